-- Date audit state after the legacy second merge over the as-written report.
WITH clean AS (
    SELECT appointment_id,
           any_value(customer_id) AS customer_id,
           any_value(appointment_date) AS appointment_date,
           any_value(modified_date) AS modified_date
    FROM (SELECT DISTINCT * FROM appointments WHERE appointment_id IS NOT NULL)
    GROUP BY appointment_id
    HAVING count(*) = 1
),
v AS (
    SELECT c.appointment_id, c.customer_id, k.last_name, k.first_name, c.appointment_date, c.modified_date
    FROM clean c JOIN appt_customers k ON c.customer_id = k.customer_id
),
m AS (
    SELECT r.*, v.last_name AS v_last, v.first_name AS v_first, v.appointment_date AS v_ad, v.modified_date AS v_md,
           CASE WHEN r.first_name <> v.first_name THEN 1
                WHEN r.last_name <> v.last_name THEN 2
                WHEN r.customer_id = v.customer_id AND r.last_name = v.last_name AND r.first_name = v.first_name
                     AND r.appointment_date <> v.appointment_date AND r.modified_date <> v.modified_date THEN 4
           END AS clause
    FROM appointment_report r JOIN v ON r.appointment_id = v.appointment_id
),
rep AS (
    SELECT appointment_id, CASE WHEN clause = 4 THEN v_ad ELSE appointment_date END AS appointment_date FROM m
    UNION ALL
    SELECT appointment_id, appointment_date FROM v WHERE appointment_id NOT IN (SELECT appointment_id FROM appointment_report)
)
SELECT a.log_id, 'Changed', a.appointment_id, a.new_date, rep.appointment_date, a.changed_by, a.change_time
FROM date_audit a JOIN rep ON a.appointment_id = rep.appointment_id
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM date_audit) + row_number() OVER (ORDER BY rep.appointment_id),
       'Added', rep.appointment_id, NULL, rep.appointment_date, 'etl', TIMESTAMP '2024-04-01 00:00:00'
FROM rep WHERE NOT EXISTS (SELECT 1 FROM date_audit a WHERE a.appointment_id = rep.appointment_id)
