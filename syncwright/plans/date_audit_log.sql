-- Date audit rows appended by the specified sync, numbered after the largest log_id.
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
ch AS (
    SELECT 'INSERT' AS action, v.appointment_id, NULL::DATE AS old_date, v.appointment_date AS new_date
    FROM v WHERE v.appointment_id NOT IN (SELECT appointment_id FROM appointment_report)
    UNION ALL
    SELECT 'DELETE', r.appointment_id, r.appointment_date, NULL
    FROM appointment_report r WHERE r.appointment_id NOT IN (SELECT appointment_id FROM v)
    UNION ALL
    SELECT 'UPDATE', r.appointment_id, r.appointment_date, v.appointment_date
    FROM appointment_report r JOIN v ON r.appointment_id = v.appointment_id
    WHERE r.last_name IS DISTINCT FROM v.last_name OR r.first_name IS DISTINCT FROM v.first_name
       OR r.appointment_date IS DISTINCT FROM v.appointment_date OR r.modified_date IS DISTINCT FROM v.modified_date
)
SELECT (SELECT coalesce(max(log_id), 0) FROM date_audit) + row_number() OVER (ORDER BY appointment_id) AS log_id,
       action, appointment_id, old_date, new_date, 'etl' AS changed_by, TIMESTAMP '2024-04-01 00:00:00' AS change_time
FROM ch
