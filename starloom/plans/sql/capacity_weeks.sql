-- Capacity person-days per person and ISO week of 2023 and 2024.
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
)
SELECT person_id, (CAST(isoyear(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS VARCHAR) || '-W' || lpad(CAST(week(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS VARCHAR), 2, '0')) AS week, CAST(sum(hours) / 8 AS DECIMAL(18, 4)) AS days
FROM cap WHERE date_key BETWEEN 20230101 AND 20241231
GROUP BY 1, 2
