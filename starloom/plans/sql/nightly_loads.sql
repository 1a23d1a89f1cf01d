-- What each extract inserted, updated and left unchanged, and the stored keys that it lacks.
WITH versions AS (
    SELECT 'pm_bookings' AS table_name, snapshot_ts, work_time_id::VARCHAR AS key, (struct_pack(person_id := person_id, project_id := project_id, task_id := task_id, activity_id := activity_id, work_date := work_date, duration_ms := duration_ms, comment := comment, billable := billable, custom_values := custom_values))::VARCHAR AS row
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, work_time_id ORDER BY last_changed DESC, record_no,
              person_id NULLS LAST, project_id NULLS LAST, task_id NULLS LAST, activity_id NULLS LAST, work_date NULLS LAST, duration_ms NULLS LAST, comment NULLS LAST, billable NULLS LAST, custom_values NULLS LAST) AS rn FROM pm_bookings)
    WHERE rn = 1
    UNION ALL
    SELECT 'tracker_worklogs' AS table_name, snapshot_ts, worklog_id::VARCHAR AS key, (struct_pack(issue_id := issue_id, author_account := author_account, author_email := author_email, started := started, time_spent_seconds := time_spent_seconds, comment_doc := comment_doc))::VARCHAR AS row
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, worklog_id ORDER BY record_no,
              issue_id NULLS LAST, author_account NULLS LAST, author_email NULLS LAST, started NULLS LAST, time_spent_seconds NULLS LAST, comment_doc NULLS LAST) AS rn FROM tracker_worklogs)
    WHERE rn = 1
    UNION ALL
    SELECT 'tracker_issues' AS table_name, snapshot_ts, issue_id::VARCHAR AS key, (struct_pack(issue_key := issue_key, summary := summary, issue_type := issue_type, project_id := project_id, project_key := project_key, assignee_account := assignee_account, parent_id := parent_id, sprints := sprints, time_original_estimate := time_original_estimate, time_spent := time_spent, time_estimate := time_estimate))::VARCHAR AS row
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, issue_id ORDER BY record_no,
              issue_key NULLS LAST, summary NULLS LAST, issue_type NULLS LAST, project_id NULLS LAST, project_key NULLS LAST, assignee_account NULLS LAST, parent_id NULLS LAST, sprints NULLS LAST, time_original_estimate NULLS LAST, time_spent NULLS LAST, time_estimate NULLS LAST) AS rn FROM tracker_issues)
    WHERE rn = 1
    UNION ALL
    SELECT 'project_tasks' AS table_name, snapshot_ts, task_id::VARCHAR AS key, (struct_pack(project_id := project_id, description := description, parent_id := parent_id, work_actual_minutes := work_actual_minutes, work_actual_days := work_actual_days, work_planned_minutes := work_planned_minutes, work_planned_days := work_planned_days, work_estimated_minutes := work_estimated_minutes, work_estimated_days := work_estimated_days, budget_values := budget_values))::VARCHAR AS row
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, task_id ORDER BY record_no,
              project_id NULLS LAST, description NULLS LAST, parent_id NULLS LAST, work_actual_minutes NULLS LAST, work_actual_days NULLS LAST, work_planned_minutes NULLS LAST, work_planned_days NULLS LAST, work_estimated_minutes NULLS LAST, work_estimated_days NULLS LAST, budget_values NULLS LAST) AS rn FROM project_tasks)
    WHERE rn = 1
    UNION ALL
    SELECT 'tracker_projects' AS table_name, snapshot_ts, project_id::VARCHAR AS key, (struct_pack(project_key := project_key, name := name, category := category))::VARCHAR AS row
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, project_id ORDER BY record_no,
              project_key NULLS LAST, name NULLS LAST, category NULLS LAST) AS rn FROM tracker_projects)
    WHERE rn = 1
    UNION ALL
    SELECT 'tracker_users' AS table_name, snapshot_ts, account_id::VARCHAR AS key, (struct_pack(display_name := display_name, email := email))::VARCHAR AS row
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, account_id ORDER BY record_no,
              display_name NULLS LAST, email NULLS LAST) AS rn FROM tracker_users)
    WHERE rn = 1
), loads AS (
    SELECT DISTINCT table_name, snapshot_ts FROM versions
), v AS (
    SELECT *, lag(row) OVER (PARTITION BY table_name, key ORDER BY snapshot_ts) AS before FROM versions
), counts AS (
    SELECT table_name, snapshot_ts, count(*) FILTER (before IS NULL) AS inserted,
           count(*) FILTER (before IS NOT NULL AND before <> row) AS updated, count(*) FILTER (before = row) AS unchanged
    FROM v GROUP BY ALL
)
SELECT c.*, sum(inserted) OVER (PARTITION BY table_name ORDER BY snapshot_ts) - inserted - updated - unchanged AS missing FROM counts c
