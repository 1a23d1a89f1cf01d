-- Regional holidays of 2023 to 2025 (load year 2025 and the two before).
WITH hol_raw AS (
    SELECT region, year, unnest(entries) AS e FROM holiday_lists
), hol AS (
    SELECT DISTINCT region, struct_extract(e, 'name') AS holiday_name,
           CAST(strftime((CASE WHEN regexp_full_match(struct_extract(e, 'datum'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(struct_extract(e, 'datum'), '%Y-%m-%d') AS DATE) END), '%Y%m%d') AS INTEGER) AS date_key, year
    FROM hol_raw WHERE (CASE WHEN regexp_full_match(struct_extract(e, 'datum'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(struct_extract(e, 'datum'), '%Y-%m-%d') AS DATE) END) IS NOT NULL
)
SELECT DISTINCT region, holiday_name, date_key FROM hol WHERE year BETWEEN 2023 AND 2025
