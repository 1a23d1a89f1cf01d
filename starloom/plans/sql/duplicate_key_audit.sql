-- Per audited extract table: business keys occurring more than once and the rows they cover.
WITH k AS (
    SELECT 'pm_bookings' AS table_name, count(*) AS n FROM pm_bookings GROUP BY work_time_id, snapshot_ts
    UNION ALL SELECT 'tracker_worklogs', count(*) FROM tracker_worklogs GROUP BY worklog_id
    UNION ALL SELECT 'tracker_issues', count(*) FROM tracker_issues GROUP BY issue_id, snapshot_ts
    UNION ALL SELECT 'pm_projects', count(*) FROM pm_projects GROUP BY project_id
    UNION ALL SELECT 'pm_persons', count(*) FROM pm_persons GROUP BY person_id
    UNION ALL SELECT 'assignments', count(*) FROM assignments GROUP BY resource_id
    UNION ALL SELECT 'invoices', count(*) FROM invoices GROUP BY invoice_id
)
SELECT table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS covered_rows
FROM k GROUP BY table_name
