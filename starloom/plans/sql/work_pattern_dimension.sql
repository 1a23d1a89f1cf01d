-- Monday-to-Friday minutes of each work calendar.
WITH wdays AS (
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
)
SELECT calendar_id, calendar_name, CAST(CAST(sign(duration_ms) * ((abs(duration_ms) * 100 + 30000) // 60000) AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS weekly_minutes,
       coalesce(monday, 0) AS monday, coalesce(tuesday, 0) AS tuesday, coalesce(wednesday, 0) AS wednesday,
       coalesce(thursday, 0) AS thursday, coalesce(friday, 0) AS friday
FROM pat
