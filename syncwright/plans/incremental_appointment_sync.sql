-- The report of appointment_sync, then merged with the view of the sources after both feeds.
WITH clean AS (
  SELECT appointment_id, any_value(customer_id) AS customer_id, any_value(appointment_date) AS appointment_date, any_value(modified_date) AS modified_date
  FROM (SELECT DISTINCT * FROM appointments WHERE appointment_id IS NOT NULL)
  GROUP BY appointment_id HAVING count(*) = 1
),
old_view AS (
  SELECT a.appointment_id, a.customer_id, c.last_name, c.first_name, a.appointment_date, a.modified_date
  FROM clean a JOIN appt_customers c USING (customer_id)
),
start_report AS (
  SELECT v.appointment_id, CASE WHEN r.appointment_id IS NULL THEN v.customer_id ELSE r.customer_id END AS customer_id
  FROM old_view v LEFT JOIN appointment_report r USING (appointment_id)
),
appointment_last AS (
  SELECT appointment_id, arg_max(op, seq) AS op, max(CASE WHEN op = 'INSERT' THEN seq END) AS inserted, max(seq) AS seq
  FROM appointment_feed GROUP BY appointment_id
),
appointment_image AS (SELECT DISTINCT seq, "after" FROM appointment_feed),
new_appointments AS (
  SELECT * FROM clean WHERE appointment_id NOT IN (SELECT appointment_id FROM appointment_last)
  UNION ALL
  SELECT l.appointment_id, i."after".customer_id, i."after".appointment_date, i."after".modified_date
  FROM appointment_last l JOIN appointment_image i USING (seq)
  WHERE l.op <> 'DELETE' AND (l.inserted IS NOT NULL OR l.appointment_id IN (SELECT appointment_id FROM clean))
),
customer_last AS (
  SELECT customer_id, arg_max(op, seq) AS op, max(CASE WHEN op = 'INSERT' THEN seq END) AS inserted, max(seq) AS seq
  FROM appt_customer_feed GROUP BY customer_id
),
customer_image AS (SELECT DISTINCT seq, "after" FROM appt_customer_feed),
new_customers AS (
  SELECT customer_id, last_name, first_name FROM appt_customers WHERE customer_id NOT IN (SELECT customer_id FROM customer_last)
  UNION ALL
  SELECT l.customer_id, i."after".last_name, i."after".first_name
  FROM customer_last l JOIN customer_image i USING (seq)
  WHERE l.op <> 'DELETE' AND (l.inserted IS NOT NULL OR l.customer_id IN (SELECT customer_id FROM appt_customers))
)
SELECT a.appointment_id, CASE WHEN r.appointment_id IS NULL THEN a.customer_id ELSE r.customer_id END AS customer_id,
       c.last_name, c.first_name, a.appointment_date, a.modified_date
FROM new_appointments a JOIN new_customers c USING (customer_id) LEFT JOIN start_report r USING (appointment_id)
