-- Tracker projects of all extracts: newest key, name and category, first extract and last extract that changed them.
WITH v AS (
    SELECT snapshot_ts, project_id, project_key, name, coalesce(category.id, -1) AS category_id
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, project_id ORDER BY record_no, project_key NULLS LAST,
                                       name NULLS LAST, category NULLS LAST) AS rn
          FROM tracker_projects)
    WHERE rn = 1
), c AS (
    SELECT *, row_number() OVER w = 1
              OR (project_key, name, category_id) IS DISTINCT FROM (lag(project_key) OVER w, lag(name) OVER w, lag(category_id) OVER w) AS changed
    FROM v WINDOW w AS (PARTITION BY project_id ORDER BY snapshot_ts)
)
SELECT project_id AS tracker_project_id, arg_max(struct_pack(k := project_key), snapshot_ts).k AS project_key,
       arg_max(struct_pack(k := name), snapshot_ts).k AS project_name, arg_max(category_id, snapshot_ts) AS category_id,
       min(snapshot_ts) AS inserted_ts, max(snapshot_ts) FILTER (changed) AS updated_ts
FROM c GROUP BY project_id
