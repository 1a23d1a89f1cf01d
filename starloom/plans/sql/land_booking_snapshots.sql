-- Rows per landed booking snapshot folder: extraction time in Berlin as year, month, day and hhmm.
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       strftime(t, '%H%M') AS hhmm, count(*) AS rows
FROM (SELECT CAST(timezone('Europe/Berlin', timezone('UTC', snapshot_ts)) AS TIMESTAMP) AS t FROM pm_bookings)
GROUP BY 1, 2, 3, 4
