-- Day labels with year, quarter, month and ISO week, neighbours and a workday flag.
WITH bounds AS (
    SELECT min(year) AS y0, max(year) AS y1 FROM holiday_lists WHERE year IS NOT NULL
), days AS (
    SELECT CAST(g.d AS DATE) AS d
    FROM bounds, generate_series(CAST(make_date(y0, 1, 1) AS TIMESTAMP), CAST(make_date(y1, 12, 31) AS TIMESTAMP),
                                 INTERVAL 1 DAY) g(d)
)
SELECT strftime(d, '%Y-%m-%d') AS day, CAST(year(d) AS VARCHAR) AS year, (CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR)) AS quarter,
       strftime(d, '%Y-%m') AS month, (CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(week(d) AS VARCHAR), 2, '0')) AS week,
       strftime(CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE), '%Y-%m') AS prev_month,
       strftime(CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS DATE), '%Y-%m') AS next_month,
       (CAST(isoyear(CAST(d - 7 AS DATE)) AS VARCHAR) || '-W' || lpad(CAST(week(CAST(d - 7 AS DATE)) AS VARCHAR), 2, '0')) AS prev_week, (CAST(isoyear(CAST(d + 7 AS DATE)) AS VARCHAR) || '-W' || lpad(CAST(week(CAST(d + 7 AS DATE)) AS VARCHAR), 2, '0')) AS next_week,
       (CAST(year(CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE)) AS VARCHAR) || '-Q' || CAST(quarter(CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE)) AS VARCHAR)) AS prev_quarter,
       (CAST(year(CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH AS DATE)) AS VARCHAR) || '-Q' || CAST(quarter(CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH AS DATE)) AS VARCHAR)) AS next_quarter,
       isodow(d) <= 5 AS is_workday
FROM days
