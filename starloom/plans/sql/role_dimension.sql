-- Roles with the name of their first resource and a flag for roles carrying conflicting names.
SELECT role_id, rtrim(arg_min(role_name, resource_id)) AS role_name,
       count(DISTINCT lower(rtrim(role_name))) AS name_count, count(DISTINCT lower(rtrim(role_name))) = 1 AS consistent
FROM assignments GROUP BY role_id
UNION ALL SELECT -1, '<N/A>', 0, false
