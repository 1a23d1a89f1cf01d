-- Calendar dimension with German and English names and ISO weeks.
WITH bounds AS (
    SELECT min(year) AS y0, max(year) AS y1 FROM holiday_lists WHERE year IS NOT NULL
), days AS (
    SELECT CAST(g.d AS DATE) AS d
    FROM bounds, generate_series(CAST(make_date(y0, 1, 1) AS TIMESTAMP), CAST(make_date(y1, 12, 31) AS TIMESTAMP),
                                 INTERVAL 1 DAY) g(d)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
       day(d) AS day, isodow(d) AS weekday, week(d) AS iso_week, isoyear(d) AS iso_year,
       isoyear(d) * 100 + week(d) AS week_key, year(d) * 100 + month(d) AS year_month,
       ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September', 'Oktober',
        'November', 'Dezember'][month(d)] AS month_name_de,
       strftime(d, '%B') AS month_name_en,
       ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(d)] AS weekday_name_de,
       strftime(d, '%A') AS weekday_name_en,
       CAST(CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS SMALLINT) AS is_weekend,
       CAST(strftime(CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE), '%Y%m%d') AS INTEGER) AS first_day_of_week,
       CAST(strftime(last_day(d), '%Y%m%d') AS INTEGER) AS last_day_of_month, day(last_day(d)) AS days_in_month
FROM days
