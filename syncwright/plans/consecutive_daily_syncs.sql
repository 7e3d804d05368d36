-- Audit rows of two daily syncs; the second day's target is the first day's report.
WITH clean_1 AS (
  SELECT appointment_id, any_value(customer_id) AS customer_id, any_value(appointment_date) AS appointment_date, any_value(modified_date) AS modified_date
  FROM (SELECT DISTINCT * FROM appointments WHERE appointment_id IS NOT NULL) GROUP BY appointment_id HAVING count(*) = 1
),
clean_2 AS (
  SELECT appointment_id, any_value(customer_id) AS customer_id, any_value(appointment_date) AS appointment_date, any_value(modified_date) AS modified_date
  FROM (SELECT DISTINCT * FROM appointments_next WHERE appointment_id IS NOT NULL) GROUP BY appointment_id HAVING count(*) = 1
),
view_1 AS (SELECT a.appointment_id, c.last_name, c.first_name, a.appointment_date, a.modified_date FROM clean_1 a JOIN appt_customers c USING (customer_id)),
view_2 AS (SELECT a.appointment_id, c.last_name, c.first_name, a.appointment_date, a.modified_date FROM clean_2 a JOIN appt_customers_next c USING (customer_id)),
states AS (
  SELECT 1 AS sync_day, coalesce(o.appointment_id, n.appointment_id) AS appointment_id, o.appointment_id AS old_id, n.appointment_id AS new_id,
         o.appointment_date AS old_date, n.appointment_date AS new_date,
         (o.last_name, o.first_name, o.appointment_date, o.modified_date) IS DISTINCT FROM (n.last_name, n.first_name, n.appointment_date, n.modified_date) AS changed
  FROM appointment_report o FULL JOIN view_1 n USING (appointment_id)
  UNION ALL
  SELECT 2, coalesce(o.appointment_id, n.appointment_id), o.appointment_id, n.appointment_id, o.appointment_date, n.appointment_date,
         (o.last_name, o.first_name, o.appointment_date, o.modified_date) IS DISTINCT FROM (n.last_name, n.first_name, n.appointment_date, n.modified_date)
  FROM view_1 o FULL JOIN view_2 n USING (appointment_id)
)
SELECT (SELECT coalesce(max(log_id), 0) FROM date_audit) + row_number() OVER (ORDER BY sync_day, appointment_id) AS log_id, CAST(sync_day AS INTEGER) AS sync_day,
       CASE WHEN old_id IS NULL THEN 'INSERT' WHEN new_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       appointment_id, old_date, new_date, 'etl' AS changed_by, TIMESTAMP '2024-04-01' + to_days(sync_day - 1) AS change_time
FROM states WHERE old_id IS NULL OR new_id IS NULL OR changed
