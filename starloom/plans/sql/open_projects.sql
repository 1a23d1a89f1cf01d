-- Projects of state 1 or 2 from the project dimension, with their manager's initials.
WITH first_projects AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY record_no, number, name) AS rn
        FROM pm_projects) WHERE rn = 1
), rows AS (
    SELECT project_id, number AS project_number, substring(name, 1, 255) AS project_name,
           CASE WHEN leader_id IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
                THEN leader_id ELSE -1 END AS manager_id,
           status_id AS state_id, CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS start_date_key,
           coalesce(CAST(strftime(end_date, '%Y%m%d') AS INTEGER), 99991231) AS end_date_key
    FROM first_projects
)
SELECT r.project_id, r.project_number, r.project_name,
       CASE WHEN r.manager_id = -1 THEN 'N/A' ELSE coalesce(p.initials, 'N/A') END AS manager_initials,
       r.start_date_key, r.end_date_key
FROM rows r LEFT JOIN pm_persons p ON p.person_id = r.manager_id
WHERE r.state_id IN (1, 2) AND r.project_id <> -1
