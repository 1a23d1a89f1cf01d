-- Known people assigned to open projects.
WITH first_projects AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY record_no, number, name) AS rn
        FROM pm_projects) WHERE rn = 1
), open_ids AS (
    SELECT project_id FROM first_projects WHERE status_id IN (1, 2) AND project_id <> -1
), fact AS (
    SELECT CASE WHEN a.person_id IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
                THEN a.person_id ELSE -1 END AS person_id,
           CASE WHEN a.project_id IN (SELECT project_id FROM pm_projects WHERE project_id IS NOT NULL)
                THEN a.project_id ELSE -1 END AS project_id
    FROM assignments a
)
SELECT DISTINCT CAST(project_id AS BIGINT) AS project_id, CAST(person_id AS BIGINT) AS person_id
FROM fact WHERE person_id <> -1 AND project_id IN (SELECT project_id FROM open_ids)
