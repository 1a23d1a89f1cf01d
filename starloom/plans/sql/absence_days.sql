-- Workdays covered by each live absence, with the absence type.
WITH cal AS (
    SELECT p.person_id, p.date_of_leaving, t.i AS pos, p.calendars[t.i].calendar_id AS calendar_id,
           CAST(timezone('Europe/Berlin', to_timestamp(p.calendars[t.i].valid_from_ms / 1000.0)) AS DATE) AS start
    FROM pm_persons p, range(1, len(p.calendars) + 1) t(i)
), cal1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id, start ORDER BY pos DESC) AS rn FROM cal) WHERE rn = 1
), intervals AS (
    SELECT person_id, calendar_id, start,
           coalesce(lead(start) OVER (PARTITION BY person_id ORDER BY start) - 1, (CASE WHEN regexp_full_match(date_of_leaving, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_of_leaving, '%Y-%m-%d') AS DATE) END),
                    DATE '9999-12-31') AS end_d,
           (CASE WHEN regexp_full_match(date_of_leaving, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_of_leaving, '%Y-%m-%d') AS DATE) END) AS leave
    FROM cal1
), hol_raw AS (
    SELECT region, year, unnest(entries) AS e FROM holiday_lists
), hol AS (
    SELECT DISTINCT region, struct_extract(e, 'name') AS holiday_name,
           CAST(strftime((CASE WHEN regexp_full_match(struct_extract(e, 'datum'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(struct_extract(e, 'datum'), '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS INTEGER) AS date_key, year
    FROM hol_raw WHERE (CASE WHEN regexp_full_match(struct_extract(e, 'datum'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(struct_extract(e, 'datum'), '%Y-%m-%d') AS DATE) END) IS NOT NULL
), abs_ok AS (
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
), ad AS (
    SELECT a.person_id, a.absence_type, CAST(g.d AS DATE) AS day
    FROM abs a, generate_series(CAST(a.s AS TIMESTAMP), CAST(a.e AS TIMESTAMP), INTERVAL 1 DAY) g(d)
    WHERE a.person_id <> -1 AND NOT a.is_deleted
)
SELECT ad.person_id, CAST(strftime(ad.day, '%Y%m%d') AS INTEGER) AS date_key, ad.absence_type
FROM ad LEFT JOIN pm_persons pp ON pp.person_id = ad.person_id
WHERE isodow(ad.day) <= 5
  AND EXISTS (SELECT 1 FROM intervals i WHERE i.person_id = ad.person_id
              AND CAST(strftime(ad.day, '%Y%m%d') AS INTEGER) BETWEEN CAST(strftime(i.start, '%Y%m%d') AS INTEGER) AND CAST(strftime(i.end_d, '%Y%m%d') AS INTEGER))
  AND NOT EXISTS (SELECT 1 FROM hol h WHERE h.region = pp.region AND h.date_key = CAST(strftime(ad.day, '%Y%m%d') AS INTEGER))
