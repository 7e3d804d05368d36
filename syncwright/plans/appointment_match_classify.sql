-- Every appointment key of report and view with its match class.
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
SELECT appointment_id,
       CASE WHEN bool_or(side = 't') AND bool_or(side = 's') THEN 'matched'
            WHEN bool_or(side = 's') THEN 'source_only' ELSE 'target_only' END
FROM (SELECT appointment_id, 't' AS side FROM appointment_report UNION ALL SELECT appointment_id, 's' FROM v)
GROUP BY appointment_id
