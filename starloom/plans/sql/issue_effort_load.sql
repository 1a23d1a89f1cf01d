-- Estimate, spent and remaining seconds of the newest version of each issue planned in a sprint.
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
)
SELECT issue_id, sprints[1].id AS sprint_id, time_original_estimate AS original_estimate, time_spent,
       time_estimate AS remaining
FROM v WHERE len(sprints) >= 1
