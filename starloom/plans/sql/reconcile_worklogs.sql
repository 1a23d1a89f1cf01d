-- PM bookings and tracker worklogs side by side per issue, person, day and comment.
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (PARTITION BY work_time_id
                                 ORDER BY last_changed DESC, snapshot_ts DESC, record_no ASC,
                                          person_id, project_id, task_id, activity_id, work_date,
                                          duration_ms, comment, billable, to_json(custom_values)) AS rn
    FROM pm_bookings
), pm_rows AS (
    SELECT CASE WHEN person_id IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
                THEN person_id ELSE -1 END AS person_id,
           CAST(strftime(work_date, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(CAST(sign(duration_ms) * ((abs(duration_ms) * 100 + 30000) // 60000) AS DECIMAL(18, 0))
                * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(9, 2)) AS minutes,
           billable,
           substring(comment, 1, 255) AS comment,
           CASE WHEN len(custom_values) >= 1 AND custom_values[1] <> '' THEN custom_values[1]
                WHEN len(custom_values) >= 3 AND custom_values[3] <> '' THEN custom_values[3]
                ELSE 'N/A' END AS issue_key
    FROM ranked WHERE rn = 1
), pm AS (
    SELECT issue_key, person_id, date_key, comment, billable,
           CAST(sum(minutes) AS DECIMAL(18, 2)) AS pm_minutes
    FROM pm_rows GROUP BY ALL
), wl AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY worklog_id ORDER BY snapshot_ts DESC, record_no ASC,
                                     issue_id, author_account, author_email, started, time_spent_seconds, comment_doc) AS rn
        FROM tracker_worklogs) WHERE rn = 1
), docs AS (
    SELECT worklog_id, comment_doc, json_valid(comment_doc) AS valid FROM wl
), nodes(worklog_id, node, path) AS (
    SELECT worklog_id, CAST(comment_doc AS JSON), CAST([] AS INTEGER[]) FROM docs
    WHERE comment_doc IS NOT NULL AND valid
    UNION ALL
    SELECT n.worklog_id, json_extract(n.node, '$.content[' || i || ']'), list_append(n.path, i)
    FROM nodes n, range(0, CAST(coalesce(json_array_length(json_extract(n.node, '$.content')), 0) AS BIGINT)) t(i)
    WHERE json_type(json_extract(n.node, '$.content')) = 'ARRAY'
), texts AS (
    SELECT worklog_id, arg_min(json_extract_string(node, '$.text'), path) AS first_text
    FROM nodes
    WHERE json_type(node) = 'OBJECT' AND json_type(json_extract(node, '$.text')) = 'VARCHAR'
    GROUP BY worklog_id
), issues AS (
    SELECT issue_id, issue_key FROM (
        SELECT issue_id, issue_key,
               row_number() OVER (PARTITION BY issue_id ORDER BY snapshot_ts DESC, record_no ASC, issue_key) AS rn
        FROM tracker_issues) WHERE rn = 1
), emails AS (
    SELECT lower(rtrim(email)) AS email_key, min(person_id) AS person_id
    FROM pm_persons WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) = 1
), tr_rows AS (
    SELECT coalesce(i.issue_key, 'N/A') AS issue_key,
           coalesce(e.person_id, -1) AS person,
           CASE WHEN regexp_full_match(substring(wl.started, 1, 10), '\d{4}-\d{2}-\d{2}')
                THEN CAST(strftime(try_strptime(substring(wl.started, 1, 10), '%Y-%m-%d'), '%Y%m%d') AS INTEGER)
                END AS date_key,
           CASE WHEN wl.comment_doc IS NULL THEN 'N/A'
                WHEN NOT d.valid THEN NULL
                WHEN t.first_text IS NULL THEN 'N/A'
                ELSE t.first_text END AS comment,
           CAST(trunc(wl.time_spent_seconds / 60) AS INTEGER) AS minutes
    FROM wl
    JOIN docs d ON d.worklog_id = wl.worklog_id
    LEFT JOIN texts t ON t.worklog_id = wl.worklog_id
    LEFT JOIN issues i ON i.issue_id = wl.issue_id
    LEFT JOIN emails e ON e.email_key = lower(rtrim(wl.author_email))
), tr AS (
    SELECT issue_key, person, date_key, comment, CAST(sum(minutes) AS DECIMAL(18, 2)) AS tracker_minutes
    FROM tr_rows GROUP BY ALL
), trk AS (
    SELECT *, lower(trim(coalesce(issue_key, ''))) AS k_issue, lower(trim(coalesce(comment, ''))) AS k_comment,
           count(*) OVER (PARTITION BY lower(trim(coalesce(issue_key, ''))), person, date_key,
                                       lower(trim(coalesce(comment, '')))) AS n_tracker
    FROM tr
), pmk AS (
    SELECT *, lower(trim(coalesce(issue_key, ''))) AS k_issue, lower(trim(coalesce(comment, ''))) AS k_comment
    FROM pm
)
SELECT p.issue_key AS pm_issue_key, p.person_id AS pm_person_id, p.date_key AS pm_date_key,
       p.comment AS pm_comment, p.billable, p.pm_minutes,
       t.issue_key AS tracker_issue_key, t.person AS tracker_person_id, t.date_key AS tracker_date_key,
       t.comment AS tracker_comment, t.tracker_minutes,
       CASE WHEN p.k_issue IS NOT NULL AND t.k_issue IS NOT NULL THEN 'matched'
            WHEN p.k_issue IS NOT NULL THEN 'pm_only' ELSE 'tracker_only' END AS state,
       CAST(CASE WHEN p.k_issue IS NOT NULL AND t.k_issue IS NOT NULL THEN t.n_tracker ELSE 0 END AS BIGINT)
           AS match_count
FROM pmk p
FULL OUTER JOIN trk t
  ON p.k_issue = t.k_issue AND p.person_id IS NOT DISTINCT FROM t.person
 AND p.date_key IS NOT DISTINCT FROM t.date_key AND p.k_comment = t.k_comment
