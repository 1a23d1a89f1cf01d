-- Hours per person, work-pattern interval and weekday for the core teams, plus the placeholder person.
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
), staff AS (
    SELECT person_id FROM pm_persons WHERE team IS NOT NULL AND team <> '' AND team <> 'Extern'
), rows AS (
    SELECT i.person_id, CAST(strftime(i.start, '%Y%m%d') AS INTEGER) AS start_date_key,
           CAST(strftime(i.end_d, '%Y%m%d') AS INTEGER) AS end_date_key, w.weekday,
           CAST(coalesce(w.minutes, 0) // 60 AS DECIMAL(12, 2)) AS hours
    FROM intervals i JOIN pat p ON p.calendar_id = i.calendar_id,
         LATERAL (VALUES (1, p.monday), (2, p.tuesday), (3, p.wednesday), (4, p.thursday), (5, p.friday)) w(weekday, minutes)
    WHERE i.person_id IN (SELECT person_id FROM staff)
)
SELECT CAST(person_id AS BIGINT) AS person_id, start_date_key, end_date_key, CAST(weekday AS INTEGER) AS weekday, hours
FROM rows
UNION ALL
SELECT -2, 19000101, 99991231, w, CAST(8 AS DECIMAL(12, 2)) FROM range(1, 6) t(w)
