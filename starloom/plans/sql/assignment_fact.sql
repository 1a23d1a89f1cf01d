-- Who holds which role on which project; unknown people and projects become -1.
SELECT a.resource_id,
       CAST(CASE WHEN p.person_id IS NULL THEN -1 ELSE a.person_id END AS BIGINT) AS person_id,
       CAST(CASE WHEN pr.project_id IS NULL THEN -1 ELSE a.project_id END AS BIGINT) AS project_id,
       a.role_id, a.external_rate, a.travel_rate
FROM assignments a
LEFT JOIN (SELECT DISTINCT person_id FROM pm_persons) p ON p.person_id = a.person_id
LEFT JOIN (SELECT DISTINCT project_id FROM pm_projects) pr ON pr.project_id = a.project_id
