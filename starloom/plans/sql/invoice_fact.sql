-- Invoices with the date as written, the project found by number, service period keys and hour buckets.
WITH p AS (
    SELECT k, project_id FROM (
        SELECT lower(rtrim(number)) AS k, project_id,
               row_number() OVER (PARTITION BY lower(rtrim(number)) ORDER BY record_no) AS rn
        FROM pm_projects)
    WHERE rn = 1
)
SELECT i.invoice_id, i.invoice_number,
       CAST(strftime(CAST(substr(i.invoice_date, 1, 10) AS DATE), '%Y%m%d') AS INTEGER) AS invoice_date_key,
       CAST(i.state_id AS INTEGER) AS state_id, i.amount, CAST(coalesce(p.project_id, -1) AS BIGINT) AS project_id,
       coalesce(CAST(strftime(try_cast(substr(i.period_from, 1, 10) AS DATE), '%Y%m%d') AS INTEGER), 0) AS start_date_key,
       coalesce(CAST(strftime(try_cast(substr(i.period_to, 1, 10) AS DATE), '%Y%m%d') AS INTEGER), 0) AS end_date_key,
       CAST(coalesce(i.hours_accountable, 0) AS DECIMAL(9, 2)) AS hours_accountable,
       CAST(coalesce(i.hours_not_accountable, 0) AS DECIMAL(9, 2)) AS hours_not_accountable,
       CAST(coalesce(i.hours_travel_accountable, 0) AS DECIMAL(9, 2)) AS hours_travel_accountable,
       CAST(coalesce(i.hours_travel_not_accountable, 0) AS DECIMAL(9, 2)) AS hours_travel_not_accountable
FROM invoices i LEFT JOIN p ON p.k = lower(rtrim(i.project_number))
