-- Each issue's project: its own mapping (most bookings on its key) if it is a root, else its parent's.
-- Rows tying on snapshot and record number are ordered by their remaining columns, nulls last.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY work_time_id
                                 ORDER BY last_changed DESC, snapshot_ts DESC, record_no ASC,
                                          person_id, project_id, task_id, activity_id, work_date,
                                          duration_ms, comment, billable, to_json(custom_values)) AS rn
    FROM pm_bookings
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), vals AS (
    SELECT cur.*,
           CASE WHEN len(custom_values) >= 1 AND custom_values[1] <> '' THEN custom_values[1] ELSE 'N/A' END AS v1,
           CASE WHEN len(custom_values) >= 2 AND custom_values[2] <> '' THEN custom_values[2] ELSE 'N/A' END AS v2,
           CASE WHEN len(custom_values) >= 3 AND custom_values[3] <> '' THEN custom_values[3] ELSE 'N/A' END AS v3
    FROM cur
), bookings AS (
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
       substring(comment, 1, 255) AS comment,
       last_changed,
       v1 AS first_value, v2 AS second_value, v3 AS third_value,
       CASE WHEN v1 = 'N/A' THEN v3 ELSE v1 END AS issue_key
FROM vals
), v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY issue_id ORDER BY snapshot_ts DESC, record_no, issue_key NULLS LAST,
                   summary NULLS LAST, issue_type NULLS LAST, project_id NULLS LAST, project_key NULLS LAST,
                   assignee_account NULLS LAST, parent_id NULLS LAST, sprints NULLS LAST,
                   time_original_estimate NULLS LAST, time_spent NULLS LAST, time_estimate NULLS LAST) AS rn
        FROM tracker_issues)
    WHERE rn = 1
), counts AS (
    SELECT lower(rtrim(issue_key)) AS k, project_id, count(*) AS n FROM bookings GROUP BY 1, 2
), issue_project AS (
    SELECT k, project_id FROM (
        SELECT k, project_id, row_number() OVER (PARTITION BY k ORDER BY n DESC, project_id) AS rn FROM counts)
    WHERE rn = 1
), own AS (
    SELECT v.issue_id, coalesce(v.parent_id, -1) AS parent_issue_id, ip.project_id AS own_project_id
    FROM v LEFT JOIN issue_project ip ON ip.k = lower(rtrim(v.issue_key))
)
SELECT o.issue_id, CAST(o.parent_issue_id AS BIGINT) AS parent_issue_id,
       CAST(coalesce(o.own_project_id, -1) AS BIGINT) AS own_project_id,
       CAST(coalesce(CASE WHEN o.parent_issue_id = -1 THEN o.own_project_id ELSE p.own_project_id END, -1) AS BIGINT)
           AS project_id
FROM own o LEFT JOIN own p ON p.issue_id = o.parent_issue_id
