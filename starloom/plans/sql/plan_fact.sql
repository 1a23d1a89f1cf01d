-- Newest planning export as plan rows, one per cell, with reference, person and period resolved.
WITH bounds AS (
    SELECT min(CAST(period[1:4] AS INTEGER)) - 1 AS y0, max(CAST(period[1:4] AS INTEGER)) + 1 AS y1
    FROM plan_cells WHERE regexp_matches(period, '^\d{4}-')
), days AS (
    SELECT CAST(g.d AS DATE) AS d
    FROM bounds, generate_series(CAST(make_date(y0, 1, 1) AS TIMESTAMP), CAST(make_date(y1, 12, 31) AS TIMESTAMP),
                                 INTERVAL 1 DAY) g(d)
), labels AS (
    SELECT strftime(d, '%Y-%m-%d') AS period, d FROM days
    UNION ALL SELECT strftime(d, '%Y-%m'), d FROM days
    UNION ALL SELECT CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(week(d) AS VARCHAR), 2, '0'), d FROM days
), pb AS (
    SELECT period, CAST(strftime(min(d), '%Y%m%d') AS INTEGER) AS s, CAST(strftime(max(d), '%Y%m%d') AS INTEGER) AS e
    FROM labels GROUP BY period
), c AS (
    SELECT * FROM plan_cells WHERE export_date = (SELECT max(export_date) FROM plan_cells)
), proj AS (
    SELECT k, project_id FROM (
        SELECT lower(rtrim(number)) AS k, project_id,
               row_number() OVER (PARTITION BY lower(rtrim(number)) ORDER BY record_no) AS rn
        FROM pm_projects)
    WHERE rn = 1
)
SELECT CAST(coalesce(p.project_id, -1) AS BIGINT) AS project_id,
       coalesce(try_cast(regexp_extract(c.ref_code, '^de-(\d{5})$', 1) AS BIGINT), -1) AS deal_id,
       coalesce(try_cast(regexp_extract(c.ref_code, '^in-(\d{5})$', 1) AS BIGINT), -1) AS internal_id,
       CAST(CASE WHEN try_cast(c.person_code AS BIGINT) IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
                 THEN try_cast(c.person_code AS BIGINT) ELSE -1 END AS BIGINT) AS person_id,
       pb.s AS start_date_key, pb.e AS end_date_key,
       c.billable_label IS DISTINCT FROM 'nicht fakturiert' AS billable,
       c.plan_state IS NOT DISTINCT FROM 'Reserviert' AS reserved,
       CAST(c.value AS DECIMAL(9, 4)) AS days
FROM c
LEFT JOIN proj p ON p.k = lower(rtrim(c.ref_code))
LEFT JOIN pb ON pb.period = c.period
