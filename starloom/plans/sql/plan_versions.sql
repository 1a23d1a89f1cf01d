-- Day-versioned plan: per export, resolved cells summed per key; a version per key and value change.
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
), proj AS (
    SELECT k, project_id FROM (
        SELECT lower(rtrim(number)) AS k, project_id,
               row_number() OVER (PARTITION BY lower(rtrim(number)) ORDER BY record_no) AS rn
        FROM pm_projects)
    WHERE rn = 1
), resolved AS (
    SELECT c.export_date, CAST(coalesce(p.project_id, -1) AS BIGINT) AS project_id,
           coalesce(try_cast(regexp_extract(c.ref_code, '^de-(\d{5})$', 1) AS BIGINT), -1) AS deal_id,
           CAST(CASE WHEN try_cast(c.person_code AS BIGINT) IN (SELECT person_id FROM pm_persons WHERE person_id IS NOT NULL)
                     THEN try_cast(c.person_code AS BIGINT) ELSE -1 END AS BIGINT) AS person_id,
           pb.s AS start_date_key, pb.e AS end_date_key,
           c.billable_label IS DISTINCT FROM 'nicht fakturiert' AS billable,
           c.plan_state IS NOT DISTINCT FROM 'Reserviert' AS reserved,
           CAST(c.value AS DECIMAL(9, 4)) AS days
    FROM plan_cells c
    LEFT JOIN proj p ON p.k = lower(rtrim(c.ref_code))
    LEFT JOIN pb ON pb.period = c.period
), exports AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS i, lead(export_date) OVER (ORDER BY export_date) AS nxt
    FROM (SELECT DISTINCT export_date FROM plan_cells)
), sums AS (
    SELECT r.project_id, r.deal_id, r.person_id, r.start_date_key, r.end_date_key, r.billable, r.reserved, e.i,
           CAST(sum(r.days) AS DECIMAL(18, 4)) AS days
    FROM resolved r JOIN exports e USING (export_date)
    WHERE NOT (r.project_id = -1 AND r.deal_id = -1)
    GROUP BY ALL
), flagged AS (
    SELECT *, CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1 OR lag(days) OVER w IS DISTINCT FROM days
                   THEN 1 ELSE 0 END AS new_version
    FROM sums
    WINDOW w AS (PARTITION BY project_id, deal_id, person_id, start_date_key, end_date_key, billable, reserved ORDER BY i)
), grouped AS (
    SELECT *, sum(new_version) OVER (PARTITION BY project_id, deal_id, person_id, start_date_key, end_date_key, billable,
                                     reserved ORDER BY i ROWS UNBOUNDED PRECEDING) AS g
    FROM flagged
), versions AS (
    SELECT project_id, deal_id, person_id, start_date_key, end_date_key, billable, reserved, g,
           min(i) AS i0, max(i) AS i1, any_value(days) AS days
    FROM grouped GROUP BY ALL
), bounded AS (
    SELECT v.*, CASE WHEN v.i0 = 1 THEN 19000101 ELSE CAST(strftime(e0.export_date, '%Y%m%d') AS INTEGER) END AS row_start,
           e1.nxt AS closing_export, (SELECT max(i) FROM exports) AS n
    FROM versions v JOIN exports e0 ON e0.i = v.i0 JOIN exports e1 ON e1.i = v.i1
)
SELECT project_id, deal_id, person_id, start_date_key, end_date_key, billable, reserved, days, row_start,
       CASE WHEN i1 = n THEN 99991231
            ELSE greatest(CAST(strftime(CAST(closing_export - 1 AS DATE), '%Y%m%d') AS INTEGER), row_start) END AS row_end,
       i1 = n AS is_current
FROM bounded
