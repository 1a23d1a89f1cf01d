-- New tasks, repaired bookings and bookings without a task after each load of tasks and bookings.
WITH loads AS (
    SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS n
    FROM (SELECT snapshot_ts FROM pm_bookings UNION SELECT snapshot_ts FROM project_tasks)
), task AS (
    SELECT task_id, min(n) AS arrived FROM project_tasks JOIN loads USING (snapshot_ts) WHERE task_id IS NOT NULL GROUP BY task_id
), v AS (  -- each booking's versions with the load that replaces them
    SELECT work_time_id, task_id, n, lead(n, 1, 1000000) OVER (PARTITION BY work_time_id ORDER BY n) AS replaced
    FROM (SELECT *, row_number() OVER (
                     PARTITION BY work_time_id, snapshot_ts ORDER BY last_changed DESC, record_no, person_id NULLS LAST, project_id NULLS LAST,
                     task_id NULLS LAST, activity_id NULLS LAST) AS rn FROM pm_bookings) JOIN loads USING (snapshot_ts)
    WHERE rn = 1
), b AS (
    SELECT v.*, arrived FROM v LEFT JOIN task USING (task_id)
)
SELECT snapshot_ts::TIMESTAMP AS snapshot_ts, (SELECT count(*) FROM task WHERE arrived = l.n) AS new_tasks,
       (SELECT count(*) FROM b WHERE b.n < l.n AND l.n <= replaced AND arrived = l.n) AS repaired,
       (SELECT count(*) FROM b WHERE b.n <= l.n AND l.n < replaced) AS stored,
       (SELECT count(*) FROM b WHERE b.n <= l.n AND l.n < replaced AND (arrived IS NULL OR arrived > l.n)) AS unknown
FROM loads l
