-- Issue efforts after replaying all extracts: a full first load, then only issues of recent and future sprints.
WITH loads AS (
    SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS n FROM (SELECT DISTINCT snapshot_ts FROM tracker_issues)
), v AS (
    SELECT n, issue_id, snapshot_ts, sprints[1].id AS sprint_id, len(sprints) AS listed, time_original_estimate, time_spent, time_estimate
    FROM (SELECT *, row_number() OVER (
                     PARTITION BY snapshot_ts, issue_id ORDER BY record_no, issue_key NULLS LAST, summary NULLS LAST,
                     issue_type NULLS LAST, project_id NULLS LAST, project_key NULLS LAST, assignee_account NULLS LAST,
                     parent_id NULLS LAST, sprints NULLS LAST, time_original_estimate NULLS LAST, time_spent NULLS LAST,
                     time_estimate NULLS LAST) AS rn
          FROM tracker_issues) JOIN loads USING (snapshot_ts)
    WHERE rn = 1
), sprint AS (
    SELECT n, sprint_id, state, start_ts FROM (
        SELECT snapshot_ts, s.id AS sprint_id, s.state AS state, s.start_ts AS start_ts,
               row_number() OVER (PARTITION BY snapshot_ts, s.id ORDER BY record_no, pos) AS rn
        FROM (SELECT snapshot_ts, record_no, unnest(sprints) AS s, generate_subscripts(sprints, 1) AS pos FROM tracker_issues)
        WHERE s.id IS NOT NULL) JOIN loads USING (snapshot_ts)
    WHERE rn = 1
), first_active AS (
    SELECT n, min(start_ts) AS start_ts FROM sprint WHERE state = 'active' GROUP BY n
), scope AS (
    SELECT n, sprint_id FROM sprint WHERE state IN ('active', 'future')
    UNION
    SELECT n, sprint_id FROM (
        SELECT s.n, sprint_id, row_number() OVER (PARTITION BY s.n ORDER BY s.start_ts DESC, sprint_id DESC) AS place
        FROM sprint s JOIN first_active f ON s.n = f.n AND s.start_ts < f.start_ts)
    WHERE place <= 2
), sprint_at AS (  -- each issue's sprint at each load
    SELECT l.n, v.issue_id, arg_max(coalesce(v.sprint_id, -9), v.n) AS sprint_id
    FROM loads l JOIN v ON v.n <= l.n GROUP BY l.n, v.issue_id
), inserted AS (
    SELECT v.* FROM v WHERE listed > 0 AND (n = 1 OR EXISTS (SELECT 1 FROM scope s WHERE s.n = v.n AND s.sprint_id = v.sprint_id))
), deleted AS (
    SELECT a.n, issue_id FROM sprint_at a JOIN scope s ON a.n = s.n AND a.sprint_id = s.sprint_id WHERE a.n > 1
)
SELECT issue_id, sprint_id, time_original_estimate AS original_estimate, time_spent, time_estimate AS remaining,
       snapshot_ts::TIMESTAMP AS loaded_ts
FROM inserted i
WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.issue_id = i.issue_id AND d.n > i.n)
