-- Assignments with their role's first-listed name and the assignment's hourly rates.
WITH roles AS (
    SELECT role_id, rtrim(arg_min(role_name, resource_id)) AS role_name FROM assignments GROUP BY role_id
)
SELECT a.role_id,
       CAST(CASE WHEN a.person_id IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
                 THEN a.person_id ELSE -1 END AS BIGINT) AS person_id,
       CAST(CASE WHEN a.project_id IN (SELECT project_id FROM pm_projects WHERE project_id IS NOT NULL)
                 THEN a.project_id ELSE -1 END AS BIGINT) AS project_id,
       r.role_name, a.external_rate AS external_rate_per_hour, a.travel_rate AS travel_rate_per_hour
FROM assignments a LEFT JOIN roles r ON r.role_id = a.role_id
