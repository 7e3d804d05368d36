-- Date audit rows with no report row, or whose new_date disagrees with the report.
SELECT a.log_id, a.appointment_id, a.new_date, r.appointment_date,
       CASE WHEN r.appointment_id IS NULL THEN 'no_report_row' ELSE 'stale_date' END
FROM date_audit a LEFT JOIN appointment_report r ON a.appointment_id = r.appointment_id
WHERE r.appointment_id IS NULL OR a.new_date IS DISTINCT FROM r.appointment_date
