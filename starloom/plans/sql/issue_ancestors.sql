-- Every issue with each known issue on its parent chain and the distance; a chain stops before repeating a node.
WITH RECURSIVE v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY issue_id ORDER BY snapshot_ts DESC, record_no, issue_key NULLS LAST,
                   summary NULLS LAST, issue_type NULLS LAST, project_id NULLS LAST, project_key NULLS LAST,
                   assignee_account NULLS LAST, parent_id NULLS LAST, sprints NULLS LAST,
                   time_original_estimate NULLS LAST, time_spent NULLS LAST, time_estimate NULLS LAST) AS rn
        FROM tracker_issues)
    WHERE rn = 1
), dim AS (
    SELECT issue_id, coalesce(parent_id, -1) AS parent FROM v
), up(issue_id, node, distance, path) AS (
    SELECT issue_id, issue_id, 0, [issue_id] FROM dim
    UNION ALL
    SELECT u.issue_id, d.parent, u.distance + 1, list_append(u.path, d.parent)
    FROM up u JOIN dim d ON d.issue_id = u.node JOIN dim p ON p.issue_id = d.parent
    WHERE NOT list_contains(u.path, d.parent)
)
SELECT issue_id, node AS ancestor_id, CAST(distance AS INTEGER) AS distance FROM up
