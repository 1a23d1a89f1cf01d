-- First day, last day and day count of every year, quarter, month, ISO week and day.
WITH bounds AS (
    SELECT min(year) AS y0, max(year) AS y1 FROM holiday_lists WHERE year IS NOT NULL
), days AS (
    SELECT CAST(g.d AS DATE) AS d
    FROM bounds, generate_series(CAST(make_date(y0, 1, 1) AS TIMESTAMP), CAST(make_date(y1, 12, 31) AS TIMESTAMP),
                                 INTERVAL 1 DAY) g(d)
), labelled AS (
    SELECT d, 'year' AS level, CAST(year(d) AS VARCHAR) AS period FROM days
    UNION ALL SELECT d, 'quarter', (CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR)) FROM days
    UNION ALL SELECT d, 'month', strftime(d, '%Y-%m') FROM days
    UNION ALL SELECT d, 'week', (CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(week(d) AS VARCHAR), 2, '0')) FROM days
    UNION ALL SELECT d, 'day', strftime(d, '%Y-%m-%d') FROM days
), agg AS (
    SELECT level, period, min(d) AS f, max(d) AS l, count(*) AS n FROM labelled GROUP BY 1, 2
)
SELECT level, period, CAST(strftime(f, '%Y%m%d') AS INTEGER) AS first_day, CAST(strftime(l, '%Y%m%d') AS INTEGER) AS last_day, CAST(n AS INTEGER) AS days,
       CAST(row_number() OVER (PARTITION BY level ORDER BY f) AS INTEGER) AS index
FROM agg
