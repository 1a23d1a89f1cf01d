-- Planned and booked days per project, person and day; each past day shows the plan valid on it.
WITH v AS (
    SELECT *, strptime(start_date_key::VARCHAR, '%Y%m%d')::DATE AS s, strptime(end_date_key::VARCHAR, '%Y%m%d')::DATE AS e
    FROM $(plan_versions) WHERE start_date_key IS NOT NULL AND end_date_key IS NOT NULL
), cap AS (
    SELECT DISTINCT person_id, date_key FROM $(daily_capacity)
), shares AS (
    SELECT v.*, coalesce(c.date_key, start_date_key) AS day, days::DOUBLE / count(*) OVER (
               PARTITION BY project_id, deal_id, v.person_id, start_date_key, end_date_key, billable, reserved, row_start) AS share
    FROM v LEFT JOIN cap c ON c.person_id = v.person_id AND c.date_key BETWEEN start_date_key AND end_date_key
), rows AS (
    SELECT CASE WHEN deal_id <> -1 THEN -2 ELSE project_id END AS project_id, person_id, day AS date_key, share AS planned, 0 AS booked
    FROM shares WHERE day BETWEEN row_start AND row_end
    UNION ALL
    SELECT CASE WHEN project_id IN (SELECT project_id FROM pm_projects) THEN project_id ELSE -1 END,
           CASE WHEN person_id IN (SELECT person_id FROM pm_persons) THEN person_id ELSE -1 END,
           strftime(work_date, '%Y%m%d')::INT, 0, round(duration_ms::DECIMAL(28, 6) / 60000, 2)::DOUBLE / 480
    FROM (SELECT *, row_number() OVER (PARTITION BY work_time_id ORDER BY last_changed DESC, snapshot_ts DESC, record_no,
                                       person_id NULLS LAST, project_id NULLS LAST, task_id NULLS LAST, activity_id NULLS LAST,
                                       work_date NULLS LAST, duration_ms NULLS LAST) AS rn FROM pm_bookings)
    WHERE rn = 1
)
SELECT project_id, person_id, date_key, coalesce(sum(planned), 0) AS planned_days, coalesce(sum(booked), 0) AS booked_days
FROM rows GROUP BY ALL
