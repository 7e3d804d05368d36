-- Specified sync, names replaced only when they differ ignoring case and trailing spaces.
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
SELECT r.appointment_id, r.customer_id,
       CASE WHEN lower(rtrim(r.last_name, ' ')) IS DISTINCT FROM lower(rtrim(v.last_name, ' ')) THEN v.last_name ELSE r.last_name END,
       CASE WHEN lower(rtrim(r.first_name, ' ')) IS DISTINCT FROM lower(rtrim(v.first_name, ' ')) THEN v.first_name ELSE r.first_name END,
       v.appointment_date, v.modified_date
FROM appointment_report r JOIN v ON r.appointment_id = v.appointment_id
UNION ALL
SELECT v.* FROM v WHERE v.appointment_id NOT IN (SELECT appointment_id FROM appointment_report)
