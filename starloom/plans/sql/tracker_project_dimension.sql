-- Tracker projects seen on issues with the newest key and their number of distinct issues.
WITH k AS (
    SELECT project_id, project_key FROM (
        SELECT project_id, project_key,
               row_number() OVER (PARTITION BY project_id ORDER BY snapshot_ts DESC, record_no) AS rn
        FROM tracker_issues)
    WHERE rn = 1
), c AS (
    SELECT project_id, count(DISTINCT issue_id) AS n FROM tracker_issues GROUP BY 1
)
SELECT k.project_id AS tracker_project_id, k.project_key, c.n AS issue_count FROM k JOIN c USING (project_id)
UNION ALL SELECT -1, '<N/A>', 0
