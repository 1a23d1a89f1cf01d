-- Project tasks with their parent; planned hours only on tasks without children.
WITH v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY task_id ORDER BY snapshot_ts DESC, record_no, project_id NULLS LAST, description NULLS LAST,
                   parent_id NULLS LAST, work_actual_minutes NULLS LAST, work_actual_days NULLS LAST, work_planned_minutes NULLS LAST,
                   work_planned_days NULLS LAST, work_estimated_minutes NULLS LAST, work_estimated_days NULLS LAST,
                   budget_values NULLS LAST) AS rn
        FROM project_tasks)
    WHERE rn = 1
)
SELECT task_id, CASE WHEN parent_id IN (SELECT task_id FROM v) THEN parent_id END AS parent_task_id,
       CASE WHEN project_id IN (SELECT project_id FROM pm_projects) THEN project_id ELSE -1 END AS project_id,
       left(description, 255) AS task_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM v c WHERE c.parent_id = v.task_id)
            THEN round(work_planned_minutes::DECIMAL(18, 6) / 60, 4)::DECIMAL(18, 4) END AS planned_hours
FROM v
