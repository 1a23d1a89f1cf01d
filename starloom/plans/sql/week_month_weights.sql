-- Share of each ISO week's Monday-to-Friday days in each month.
WITH bounds AS (
    SELECT min(year) AS y0, max(year) AS y1 FROM holiday_lists WHERE year IS NOT NULL
), days AS (
    SELECT CAST(g.d AS DATE) AS d
    FROM bounds, generate_series(CAST(make_date(y0, 1, 1) AS TIMESTAMP), CAST(make_date(y1, 12, 31) AS TIMESTAMP),
                                 INTERVAL 1 DAY) g(d)
), mondays AS (
    SELECT DISTINCT CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS monday FROM days
), wd AS (
    SELECT monday, CAST(monday + CAST(i AS INTEGER) AS DATE) AS d FROM mondays, range(0, 5) t(i)
), weights AS (
    SELECT (CAST(isoyear(monday) AS VARCHAR) || '-W' || lpad(CAST(week(monday) AS VARCHAR), 2, '0')) AS week, strftime(d, '%Y-%m') AS month, count(*) / 5.0 AS weight FROM wd GROUP BY 1, 2
)
SELECT week, month, CAST(weight AS DOUBLE) AS weight FROM weights WHERE weight > 0
