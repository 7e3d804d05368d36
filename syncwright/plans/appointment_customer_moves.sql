-- Appointments whose customer differs between report and view.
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
SELECT r.appointment_id, r.customer_id, v.customer_id
FROM appointment_report r JOIN v ON r.appointment_id = v.appointment_id
WHERE r.customer_id IS DISTINCT FROM v.customer_id
