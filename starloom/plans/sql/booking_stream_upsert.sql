-- Current version of every booking: greatest last_changed, then snapshot, then smallest record number.
SELECT * EXCLUDE (rn, record_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY work_time_id
                                 ORDER BY last_changed DESC, snapshot_ts DESC, record_no ASC,
                                          person_id, project_id, task_id, activity_id, work_date,
                                          duration_ms, comment, billable, to_json(custom_values)) AS rn
    FROM pm_bookings)
WHERE rn = 1
