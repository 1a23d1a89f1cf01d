-- Booking archive: current bookings dated before 2023-01-01, comments cut to 950 characters.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY work_time_id
                                 ORDER BY last_changed DESC, snapshot_ts DESC, record_no ASC,
                                          person_id, project_id, task_id, activity_id, work_date,
                                          duration_ms, comment, billable, to_json(custom_values)) AS rn
    FROM pm_bookings
), cur AS (
    SELECT * FROM ranked WHERE rn = 1 AND work_date < DATE '2023-01-01'
), vals AS (
    SELECT cur.*,
           CASE WHEN len(custom_values) >= 1 AND custom_values[1] <> '' THEN custom_values[1] ELSE 'N/A' END AS v1,
           CASE WHEN len(custom_values) >= 2 AND custom_values[2] <> '' THEN custom_values[2] ELSE 'N/A' END AS v2,
           CASE WHEN len(custom_values) >= 3 AND custom_values[3] <> '' THEN custom_values[3] ELSE 'N/A' END AS v3
    FROM cur
),
shaped AS (
SELECT work_time_id,
       CAST(strftime(work_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(CAST(sign(duration_ms) * ((abs(duration_ms) * 100 + 30000) // 60000) AS DECIMAL(18, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(9, 2)) AS minutes,
       CASE WHEN project_id IN (SELECT project_id FROM pm_projects WHERE project_id IS NOT NULL)
            THEN project_id ELSE -1 END AS project_id,
       task_id, activity_id,
       CASE WHEN person_id IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
            THEN person_id ELSE -1 END AS person_id,
       billable,
       substring(comment, 1, 950) AS comment,
       last_changed,
       v1 AS first_value, v2 AS second_value, v3 AS third_value,
       CASE WHEN v1 = 'N/A' THEN v3 ELSE v1 END AS issue_key
FROM vals
)
SELECT work_time_id, project_id, issue_key, task_id, comment, date_key, person_id, last_changed, minutes, billable
FROM shaped
