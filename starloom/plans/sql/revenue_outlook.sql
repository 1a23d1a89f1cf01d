-- Money worked, planned and invoiced per project and month, and the running total.
WITH b AS MATERIALIZED (
    SELECT CASE WHEN project_id IN (SELECT project_id FROM pm_projects) THEN project_id ELSE -1 END AS project_id,
           CASE WHEN person_id IN (SELECT person_id FROM pm_persons) THEN person_id ELSE -1 END AS person_id,
           strftime(work_date, '%Y%m%d')::INT AS date_key, billable, round(duration_ms::DECIMAL(28, 6) / 60000, 2)::DOUBLE AS minutes
    FROM (SELECT *, row_number() OVER (PARTITION BY work_time_id ORDER BY last_changed DESC, snapshot_ts DESC, record_no,
                                       person_id NULLS LAST, project_id NULLS LAST, task_id NULLS LAST, activity_id NULLS LAST,
                                       work_date NULLS LAST, duration_ms NULLS LAST) AS rn FROM pm_bookings)
    WHERE rn = 1
), rates AS (
    SELECT person_id, project_id, round(avg(external_rate), 4) AS rate FROM assignments GROUP BY ALL
), last AS (
    SELECT project_id, max(date_key) AS last FROM b GROUP BY ALL
), rows AS (
    SELECT project_id, date_key // 100 AS month, coalesce(minutes / 60 * rate, 0) AS worked, 0 AS planned, 0 AS invoiced
    FROM b LEFT JOIN rates USING (person_id, project_id) WHERE billable
    UNION ALL
    SELECT d.project_id, date_key // 100, 0, coalesce(cost, 0)::DOUBLE, 0
    FROM $(daily_plan) d LEFT JOIN last USING (project_id) WHERE billable AND (last IS NULL OR date_key > last)
    UNION ALL
    SELECT project_id, invoice_date_key // 100, 0, 0, amount FROM $(invoice_fact)
), months AS (
    SELECT project_id, month, sum(worked)::DOUBLE AS worked, sum(planned)::DOUBLE AS planned, sum(invoiced)::DECIMAL(18, 2) AS invoiced
    FROM rows WHERE project_id NOT IN (-1, -2) AND month IS NOT NULL GROUP BY ALL
)
SELECT m.*, sum(worked + planned) OVER (PARTITION BY project_id ORDER BY month) AS total, budget
FROM months m LEFT JOIN $(budget_fact) USING (project_id)
