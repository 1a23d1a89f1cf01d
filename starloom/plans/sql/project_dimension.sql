-- Projects after one load into an empty project dimension, with the unknown member.
WITH first_projects AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY record_no, number, name) AS rn
        FROM pm_projects) WHERE rn = 1
), rows AS (
    SELECT project_id, number AS project_number, substring(name, 1, 255) AS project_name,
           CASE WHEN leader_id IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
                THEN leader_id ELSE -1 END AS manager_id,
           coalesce(client_ids[1], -1) AS customer_id, status_id AS state_id,
           CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS start_date_key, coalesce(CAST(strftime(end_date, '%Y%m%d') AS INTEGER), 99991231) AS end_date_key
    FROM first_projects
)
SELECT * FROM rows
UNION ALL
SELECT -1, '<N/A>', '<N/A>', -1, -1, -1, 19000101, 19000101
WHERE NOT EXISTS (SELECT 1 FROM rows WHERE project_id = -1)
