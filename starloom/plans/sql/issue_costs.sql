-- Each sprint-planned issue's estimate, spent and remaining minutes priced at its assignee's mean project rate.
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
), pm AS (
    SELECT person_id, lower(rtrim(email)) AS ek FROM pm_persons
), shared AS (
    SELECT ek, count(*) AS n FROM pm WHERE ek IS NOT NULL GROUP BY ek
), pmm AS (
    SELECT pm.person_id, pm.ek, CASE WHEN s.n = 1 THEN pm.ek END AS mk FROM pm LEFT JOIN shared s ON s.ek = pm.ek
), accounts AS (
    SELECT DISTINCT author_account FROM tracker_worklogs WHERE author_account IS NOT NULL
), mails AS (
    SELECT author_account, author_email FROM (
        SELECT author_account, author_email,
               row_number() OVER (PARTITION BY author_account ORDER BY worklog_id, author_email) AS rn
        FROM tracker_worklogs WHERE author_account IS NOT NULL AND author_email IS NOT NULL) WHERE rn = 1
), tr AS (
    SELECT a.author_account, lower(rtrim(m.author_email)) AS tk
    FROM accounts a LEFT JOIN mails m ON m.author_account = a.author_account
), rows AS (
    SELECT coalesce(p.person_id, -1) AS person_id, coalesce(t.author_account, 'N/A') AS tracker_account,
           coalesce(CASE WHEN p.person_id IS NOT NULL THEN p.ek ELSE t.tk END, 'N/A') AS email
    FROM pmm p FULL OUTER JOIN tr t ON p.mk = t.tk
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
), account_person AS (
    SELECT tracker_account, min(person_id) AS person_id FROM rows
    WHERE tracker_account <> 'N/A' AND person_id <> -1 GROUP BY 1
), rates AS (
    SELECT person_id, project_id,
           CAST(CAST((CAST(sum(external_rate) * 10000 AS HUGEINT) * 2 + count(external_rate))
                     // (2 * count(external_rate)) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(13, 4)) AS rate
    FROM assignments WHERE external_rate IS NOT NULL GROUP BY 1, 2
), effort AS (
    SELECT v.issue_id, v.issue_key, v.assignee_account,
           coalesce(v.time_original_estimate // 60, 0) AS estimate_minutes,
           coalesce(v.time_spent // 60, 0) AS spent_minutes,
           coalesce(v.time_estimate // 60, 0) AS remaining_minutes
    FROM v WHERE len(v.sprints) >= 1
), priced AS (
    SELECT e.issue_id, CAST(coalesce(ip.project_id, -1) AS BIGINT) AS project_id,
           CAST(coalesce(ap.person_id, -1) AS BIGINT) AS person_id,
           e.estimate_minutes, e.spent_minutes, e.remaining_minutes
    FROM effort e
    LEFT JOIN issue_project ip ON ip.k = lower(rtrim(e.issue_key))
    LEFT JOIN account_person ap ON ap.tracker_account = e.assignee_account
)
SELECT p.issue_id, p.project_id, p.person_id, CAST(p.estimate_minutes AS BIGINT) AS estimate_minutes,
       CAST(p.spent_minutes AS BIGINT) AS spent_minutes, CAST(p.remaining_minutes AS BIGINT) AS remaining_minutes,
       r.rate,
       CAST(CAST(p.estimate_minutes // 60 AS DECIMAL(18, 0)) * r.rate AS DECIMAL(18, 4)) AS estimate_cost,
       CAST(CAST(p.spent_minutes // 60 AS DECIMAL(18, 0)) * r.rate AS DECIMAL(18, 4)) AS spent_cost,
       CAST(CAST(p.remaining_minutes // 60 AS DECIMAL(18, 0)) * r.rate AS DECIMAL(18, 4)) AS remaining_cost
FROM priced p LEFT JOIN rates r ON r.person_id = p.person_id AND r.project_id = p.project_id
