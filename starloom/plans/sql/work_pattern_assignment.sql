-- Closed validity intervals of each person's work calendars.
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
)
SELECT person_id, calendar_id, CAST(strftime(start, '%Y%m%d') AS INTEGER) AS start_date_key, CAST(strftime(end_d, '%Y%m%d') AS INTEGER) AS end_date_key,
       CAST(strftime(leave, '%Y%m%d') AS INTEGER) AS leave_date_key
FROM intervals
