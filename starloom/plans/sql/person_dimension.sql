-- PM staff after one load into an empty person dimension, with the unknown member.
WITH rows AS (
    SELECT person_id,
           CASE WHEN initials IS NULL OR initials = '' THEN 'N/A' ELSE initials END AS initials,
           CASE WHEN first_name IS NULL OR first_name = '' THEN 'N/A' ELSE first_name END AS first_name,
           CASE WHEN last_name IS NULL OR last_name = '' THEN 'N/A' ELSE last_name END AS last_name,
           CASE WHEN email IS NULL OR email = '' THEN 'N/A' ELSE email END AS email,
           CAST(strftime((CASE WHEN regexp_full_match(date_of_leaving, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_of_leaving, '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS INTEGER) AS leave_date_key,
           (CASE WHEN regexp_full_match(date_of_leaving, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_of_leaving, '%Y-%m-%d') AS DATE) END) IS NULL AS is_active
    FROM pm_persons
)
SELECT * FROM rows
UNION ALL
SELECT -1, '<N/A>', '<N/A>', '<N/A>', '<N/A>', NULL, false
WHERE NOT EXISTS (SELECT 1 FROM rows WHERE person_id = -1)
