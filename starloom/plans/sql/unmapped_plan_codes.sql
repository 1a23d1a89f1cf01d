-- Plan reference codes resolving to neither a project nor a deal: first and last failing export, open if failing now.
WITH proj AS (
    SELECT DISTINCT lower(rtrim(number)) AS k FROM pm_projects
), fails AS (
    SELECT DISTINCT c.export_date, c.ref_code FROM plan_cells c
    LEFT JOIN proj p ON p.k = lower(rtrim(c.ref_code))
    WHERE p.k IS NULL AND try_cast(regexp_extract(c.ref_code, '^de-(\d{5})$', 1) AS BIGINT) IS NULL
)
SELECT ref_code, max(export_date) = (SELECT max(export_date) FROM plan_cells) AS is_open,
       min(export_date) AS first_failed, max(export_date) AS last_failed
FROM fails GROUP BY ref_code
