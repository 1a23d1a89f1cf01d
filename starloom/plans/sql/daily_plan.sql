-- Plan days of the newest export spread evenly over the person's capacity days in each period, priced.
-- A period without a capacity day puts all its days on its start date; deal rows go to project -2.
WITH cal AS (
    SELECT p.person_id, p.date_of_leaving, t.i AS pos, p.calendars[t.i].calendar_id AS calendar_id,
           CAST(timezone('Europe/Berlin', to_timestamp(p.calendars[t.i].valid_from_ms / 1000.0)) AS DATE) AS start
    FROM pm_persons p, range(1, len(p.calendars) + 1) t(i)
), cal1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id, start ORDER BY pos DESC) AS rn FROM cal) WHERE rn = 1
), intervals AS (
    SELECT person_id, calendar_id, start,
           coalesce(lead(start) OVER (PARTITION BY person_id ORDER BY start) - 1, (CASE WHEN regexp_full_match(date_of_leaving, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_of_leaving, '%Y-%m-%d') AS DATE) END),
                    DATE '9999-12-31') AS end_d,
           (CASE WHEN regexp_full_match(date_of_leaving, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_of_leaving, '%Y-%m-%d') AS DATE) END) AS leave
    FROM cal1
), wdays AS (
    SELECT calendar_id, lower(trim(struct_extract(d, 'day_name'))) AS dn, struct_extract(d, 'duration_ms') AS ms
    FROM (SELECT calendar_id, unnest(days) AS d FROM work_calendars)
), pat AS (
    SELECT c.calendar_id, c.name AS calendar_name, c.duration_ms,
           CAST(sign(sum(w.ms) FILTER (WHERE w.dn = 'monday')) * ((abs(sum(w.ms) FILTER (WHERE w.dn = 'monday')) + 30000) // 60000) AS INTEGER) AS monday,
           CAST(sign(sum(w.ms) FILTER (WHERE w.dn = 'tuesday')) * ((abs(sum(w.ms) FILTER (WHERE w.dn = 'tuesday')) + 30000) // 60000) AS INTEGER) AS tuesday,
           CAST(sign(sum(w.ms) FILTER (WHERE w.dn = 'wednesday')) * ((abs(sum(w.ms) FILTER (WHERE w.dn = 'wednesday')) + 30000) // 60000) AS INTEGER) AS wednesday,
           CAST(sign(sum(w.ms) FILTER (WHERE w.dn = 'thursday')) * ((abs(sum(w.ms) FILTER (WHERE w.dn = 'thursday')) + 30000) // 60000) AS INTEGER) AS thursday,
           CAST(sign(sum(w.ms) FILTER (WHERE w.dn = 'friday')) * ((abs(sum(w.ms) FILTER (WHERE w.dn = 'friday')) + 30000) // 60000) AS INTEGER) AS friday
    FROM work_calendars c LEFT JOIN wdays w ON w.calendar_id = c.calendar_id
    GROUP BY c.calendar_id, c.name, c.duration_ms
), hol_raw AS (
    SELECT region, year, unnest(entries) AS e FROM holiday_lists
), hol AS (
    SELECT DISTINCT region, struct_extract(e, 'name') AS holiday_name,
           CAST(strftime((CASE WHEN regexp_full_match(struct_extract(e, 'datum'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(struct_extract(e, 'datum'), '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS INTEGER) AS date_key, year
    FROM hol_raw WHERE (CASE WHEN regexp_full_match(struct_extract(e, 'datum'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(struct_extract(e, 'datum'), '%Y-%m-%d') AS DATE) END) IS NOT NULL
), abs_ok AS (
    SELECT *, (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) AS s, (CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END) AS e FROM absences
), abs_grouped AS (
    SELECT lower(rtrim(mail)) AS email, s, e, min(absence_type) AS absence_type
    FROM abs_ok WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s GROUP BY 1, 2, 3
), mail_person AS (
    SELECT lower(rtrim(email)) AS k, min(person_id) AS pid
    FROM pm_persons WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) = 1
), abs AS (
    SELECT g.email, coalesce(m.pid, -1) AS person_id, g.absence_type, CAST(strftime(g.s, '%Y%m%d') AS INTEGER) AS date_from_key,
           CAST(strftime(g.e, '%Y%m%d') AS INTEGER) AS date_to_key, 'released' AS state, false AS is_deleted, g.s, g.e
    FROM abs_grouped g LEFT JOIN mail_person m ON m.k = g.email
), cap_days AS (
    SELECT i.person_id, i.calendar_id, CAST(g.d AS DATE) AS day
    FROM intervals i,
         generate_series(CAST(greatest(i.start, DATE '2022-01-01') AS TIMESTAMP),
                         CAST(least(i.end_d, DATE '2024-12-31') AS TIMESTAMP), INTERVAL 1 DAY) g(d)
    WHERE greatest(i.start, DATE '2022-01-01') <= least(i.end_d, DATE '2024-12-31')
), cap AS (
    SELECT DISTINCT c.person_id, CAST(strftime(c.day, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(coalesce(CASE isodow(c.day) WHEN 1 THEN p.monday WHEN 2 THEN p.tuesday WHEN 3 THEN p.wednesday
                 WHEN 4 THEN p.thursday ELSE p.friday END, 0) // 60 AS DECIMAL(12, 2)) AS hours
    FROM cap_days c JOIN pat p ON p.calendar_id = c.calendar_id
    LEFT JOIN pm_persons pp ON pp.person_id = c.person_id
    WHERE isodow(c.day) <= 5
      AND NOT EXISTS (SELECT 1 FROM hol h WHERE h.region = pp.region AND h.date_key = CAST(strftime(c.day, '%Y%m%d') AS INTEGER))
      AND NOT EXISTS (SELECT 1 FROM abs a WHERE a.person_id = c.person_id AND a.person_id <> -1
                      AND CAST(strftime(c.day, '%Y%m%d') AS INTEGER) BETWEEN a.date_from_key AND a.date_to_key)
), capdays AS (
    SELECT DISTINCT person_id, date_key FROM cap
), bounds AS (
    SELECT min(year) AS y0, max(year) AS y1 FROM holiday_lists WHERE year IS NOT NULL
), days AS (
    SELECT CAST(g.d AS DATE) AS d
    FROM bounds, generate_series(CAST(make_date(y0, 1, 1) AS TIMESTAMP), CAST(make_date(y1, 12, 31) AS TIMESTAMP),
                                 INTERVAL 1 DAY) g(d)
), labels AS (
    SELECT strftime(d, '%Y-%m-%d') AS period, d FROM days
    UNION ALL SELECT strftime(d, '%Y-%m'), d FROM days
    UNION ALL SELECT CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(week(d) AS VARCHAR), 2, '0'), d FROM days
), pb AS (
    SELECT period, CAST(strftime(min(d), '%Y%m%d') AS INTEGER) AS s, CAST(strftime(max(d), '%Y%m%d') AS INTEGER) AS e
    FROM labels GROUP BY period
), c AS (
    SELECT * FROM plan_cells WHERE export_date = (SELECT max(export_date) FROM plan_cells)
), proj AS (
    SELECT k, project_id FROM (
        SELECT lower(rtrim(number)) AS k, project_id,
               row_number() OVER (PARTITION BY lower(rtrim(number)) ORDER BY record_no) AS rn
        FROM pm_projects)
    WHERE rn = 1
), plan_rows AS (
    SELECT DISTINCT * FROM (SELECT CAST(coalesce(p.project_id, -1) AS BIGINT) AS project_id,
       coalesce(try_cast(regexp_extract(c.ref_code, '^de-(\d{5})$', 1) AS BIGINT), -1) AS deal_id,
       coalesce(try_cast(regexp_extract(c.ref_code, '^in-(\d{5})$', 1) AS BIGINT), -1) AS internal_id,
       CAST(CASE WHEN try_cast(c.person_code AS BIGINT) IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
                 THEN try_cast(c.person_code AS BIGINT) ELSE -1 END AS BIGINT) AS person_id,
       pb.s AS start_date_key, pb.e AS end_date_key,
       c.billable_label IS DISTINCT FROM 'nicht fakturiert' AS billable,
       c.plan_state IS NOT DISTINCT FROM 'Reserviert' AS reserved,
       CAST(c.value AS DECIMAL(9, 4)) AS days
FROM c
LEFT JOIN proj p ON p.k = lower(rtrim(c.ref_code))
LEFT JOIN pb ON pb.period = c.period)
    WHERE start_date_key IS NOT NULL AND end_date_key IS NOT NULL
), hits AS (
    SELECT p.*, d.date_key AS day_key, count(*) OVER (PARTITION BY p.project_id, p.deal_id, p.internal_id, p.person_id, p.start_date_key, p.end_date_key, p.billable, p.reserved, p.days) AS n
    FROM plan_rows p JOIN capdays d ON d.person_id = p.person_id AND d.date_key BETWEEN p.start_date_key AND p.end_date_key
), spread AS (
    SELECT project_id, deal_id, internal_id, person_id, start_date_key, end_date_key, billable, reserved, days, day_key AS date_key, CAST(CAST(sign(CAST(days * 10000 AS BIGINT)) * ((abs(CAST(days * 10000 AS BIGINT)) * 200 + n) // (2 * n)) AS DECIMAL(18, 0))
                * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6)) AS share FROM hits
    UNION ALL
    SELECT project_id, deal_id, internal_id, person_id, start_date_key, end_date_key, billable, reserved, days, start_date_key, CAST(days AS DECIMAL(18, 6)) FROM plan_rows p
    WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.person_id = p.person_id AND h.project_id = p.project_id
                      AND h.deal_id = p.deal_id AND h.internal_id = p.internal_id
                      AND h.start_date_key = p.start_date_key AND h.end_date_key = p.end_date_key
                      AND h.billable = p.billable AND h.reserved = p.reserved AND h.days = p.days)
), rates AS (
    SELECT person_id, project_id,
           CAST(CAST((CAST(sum(external_rate) * 10000 AS HUGEINT) * 2 + count(external_rate))
                     // (2 * count(external_rate)) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(13, 4)) AS rate
    FROM assignments WHERE external_rate IS NOT NULL GROUP BY 1, 2
)
SELECT DISTINCT s.person_id, CAST(CASE WHEN s.deal_id <> -1 THEN -2 ELSE s.project_id END AS BIGINT) AS project_id,
       s.deal_id, CAST(s.date_key AS INTEGER) AS date_key, s.billable, s.reserved, s.share AS days,
       CAST(round(s.share * 8 * r.rate, 4) AS DECIMAL(18, 4)) AS cost
FROM spread s LEFT JOIN rates r ON r.person_id = s.person_id AND r.project_id = s.project_id
