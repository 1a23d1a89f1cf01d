-- Every booking row as extracted.
SELECT work_time_id, snapshot_ts, record_no, person_id, project_id, task_id, activity_id, work_date, duration_ms, comment,
       billable, last_changed, custom_values
FROM pm_bookings
