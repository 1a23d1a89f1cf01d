-- Sprints named on issues, attributes from the newest occurrence, with a short display name.
WITH occ AS (
    SELECT snapshot_ts, record_no, unnest(sprints) AS s, generate_subscripts(sprints, 1) AS pos FROM tracker_issues
), ranked AS (
    SELECT s.id AS sprint_id, s.name AS sprint_name, s.state AS state, s.start_ts AS start_ts, s.end_ts AS end_ts,
           row_number() OVER (PARTITION BY s.id ORDER BY snapshot_ts DESC, record_no, pos) AS rn
    FROM occ WHERE s.id IS NOT NULL
)
SELECT sprint_id, sprint_name, state,
       CAST(strftime(CAST(start_ts AS DATE), '%Y%m%d') AS INTEGER) AS start_date_key,
       CAST(strftime(CAST(end_ts AS DATE), '%Y%m%d') AS INTEGER) AS end_date_key,
       CASE WHEN strpos(lower(sprint_name), 't') > 0 THEN substr(sprint_name, strpos(lower(sprint_name), 't') + 2)
            ELSE '' END AS short_name
FROM ranked WHERE rn = 1
UNION ALL SELECT -1, '<N/A>', '<N/A>', 19000101, 19000101, ''
