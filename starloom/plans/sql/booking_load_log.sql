-- Inserted, updated and unchanged bookings when the snapshots are merged in time order.
WITH v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY work_time_id, snapshot_ts
                   ORDER BY last_changed DESC, record_no, person_id NULLS LAST, project_id NULLS LAST,
                            task_id NULLS LAST, activity_id NULLS LAST, work_date NULLS LAST,
                            duration_ms NULLS LAST, comment NULLS LAST, billable NULLS LAST,
                            to_json(custom_values) NULLS LAST) AS rn
        FROM pm_bookings)
    WHERE rn = 1
), w AS (
    SELECT snapshot_ts,
           lag(snapshot_ts) OVER o IS NULL AS first_seen,
           person_id IS NOT DISTINCT FROM lag(person_id) OVER o
           AND project_id IS NOT DISTINCT FROM lag(project_id) OVER o
           AND task_id IS NOT DISTINCT FROM lag(task_id) OVER o
           AND activity_id IS NOT DISTINCT FROM lag(activity_id) OVER o
           AND work_date IS NOT DISTINCT FROM lag(work_date) OVER o
           AND duration_ms IS NOT DISTINCT FROM lag(duration_ms) OVER o
           AND comment IS NOT DISTINCT FROM lag(comment) OVER o
           AND billable IS NOT DISTINCT FROM lag(billable) OVER o
           AND custom_values IS NOT DISTINCT FROM lag(custom_values) OVER o AS same
    FROM v WINDOW o AS (PARTITION BY work_time_id ORDER BY snapshot_ts)
)
SELECT s.snapshot_ts,
       CAST(count(*) FILTER (WHERE first_seen) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE NOT first_seen AND NOT same) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE NOT first_seen AND same) AS BIGINT) AS unchanged,
       CAST(0 AS BIGINT) AS deleted
FROM (SELECT DISTINCT snapshot_ts FROM pm_bookings) s LEFT JOIN w USING (snapshot_ts)
GROUP BY s.snapshot_ts
