-- One row per key the specified sync inserts, deletes or updates, with old and new values.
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
)
SELECT v.appointment_id, 'INSERT', NULL::BIGINT, v.customer_id, NULL, v.last_name, NULL, v.first_name,
       NULL::DATE, v.appointment_date, NULL::TIMESTAMP, v.modified_date
FROM v WHERE v.appointment_id NOT IN (SELECT appointment_id FROM appointment_report)
UNION ALL
SELECT r.appointment_id, 'DELETE', r.customer_id, NULL, r.last_name, NULL, r.first_name, NULL,
       r.appointment_date, NULL, r.modified_date, NULL
FROM appointment_report r WHERE r.appointment_id NOT IN (SELECT appointment_id FROM v)
UNION ALL
SELECT r.appointment_id, 'UPDATE', r.customer_id, r.customer_id, r.last_name, v.last_name, r.first_name, v.first_name,
       r.appointment_date, v.appointment_date, r.modified_date, v.modified_date
FROM appointment_report r JOIN v ON r.appointment_id = v.appointment_id
WHERE r.last_name IS DISTINCT FROM v.last_name OR r.first_name IS DISTINCT FROM v.first_name
   OR r.appointment_date IS DISTINCT FROM v.appointment_date OR r.modified_date IS DISTINCT FROM v.modified_date
