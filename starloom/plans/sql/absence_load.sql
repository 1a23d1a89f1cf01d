-- HR absences after one load into an empty absence table.
WITH abs_ok AS (
    SELECT *, (CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) AS s, (CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END) AS e FROM absences
), abs_grouped AS (
    SELECT lower(rtrim(mail)) AS email, s, e, min(absence_type) AS absence_type
    FROM abs_ok WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s GROUP BY 1, 2, 3
), mail_person AS (
    SELECT lower(rtrim(email)) AS k, min(person_id) AS pid
    FROM pm_persons WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) = 1
), abs AS (
    SELECT g.email, coalesce(m.pid, -1) AS person_id, g.absence_type, CAST(strftime(g.s, '%Y%m%d') AS INTEGER) AS date_from_key,
           CAST(strftime(g.e, '%Y%m%d') AS INTEGER) AS date_to_key, 'released' AS state, false AS is_deleted, g.s, g.e
    FROM abs_grouped g LEFT JOIN mail_person m ON m.k = g.email
)
SELECT email, person_id, absence_type, date_from_key, date_to_key, state, is_deleted FROM abs
