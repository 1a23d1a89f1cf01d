-- Newest row of every issue, soft-deleted when it vanished from the newest snapshot inside the recent sprints.
-- Rows tying on snapshot and record number are ordered by their remaining columns, nulls last.
WITH v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY issue_id ORDER BY snapshot_ts DESC, record_no, issue_key NULLS LAST,
                   summary NULLS LAST, issue_type NULLS LAST, project_id NULLS LAST, project_key NULLS LAST,
                   assignee_account NULLS LAST, parent_id NULLS LAST, sprints NULLS LAST,
                   time_original_estimate NULLS LAST, time_spent NULLS LAST, time_estimate NULLS LAST) AS rn
        FROM tracker_issues)
    WHERE rn = 1
), occ AS (
    SELECT snapshot_ts, record_no, unnest(sprints) AS s, generate_subscripts(sprints, 1) AS pos FROM tracker_issues
), sprint AS (
    SELECT sprint_id, state, start_ts FROM (
        SELECT s.id AS sprint_id, s.state AS state, s.start_ts AS start_ts,
               row_number() OVER (PARTITION BY s.id ORDER BY snapshot_ts DESC, record_no, pos) AS rn
        FROM occ WHERE s.id IS NOT NULL)
    WHERE rn = 1
), active AS (
    SELECT sprint_id, start_ts FROM sprint WHERE state = 'active'
), earlier AS (
    SELECT sprint_id FROM sprint WHERE start_ts < (SELECT min(start_ts) FROM active)
    ORDER BY start_ts DESC, sprint_id DESC LIMIT 2
), recent AS (
    SELECT sprint_id FROM active UNION SELECT sprint_id FROM earlier
), rows AS (
    SELECT issue_id, issue_key, summary AS issue_name, coalesce(parent_id, -1) AS parent_issue_id,
           issue_type.id AS issue_type_id, project_id AS tracker_project_id,
           coalesce(sprints[1].id, -1) AS sprint_id, coalesce(assignee_account, 'N/A') AS assignee_account
    FROM v
)
SELECT r.*, (r.issue_id NOT IN (SELECT issue_id FROM tracker_issues
                                WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM tracker_issues))
             AND r.sprint_id IN (SELECT sprint_id FROM recent)) AS deleted
FROM rows r
