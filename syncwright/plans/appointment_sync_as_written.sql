-- Report after one run of the legacy first-match-wins clause list.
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
)
SELECT appointment_id, customer_id,
       CASE WHEN clause = 2 THEN v_last ELSE last_name END,
       CASE WHEN clause = 1 THEN v_first ELSE first_name END,
       CASE WHEN clause = 4 THEN v_ad ELSE appointment_date END,
       CASE WHEN clause = 4 THEN v_md ELSE modified_date END
FROM m
UNION ALL
SELECT v.* FROM v WHERE v.appointment_id NOT IN (SELECT appointment_id FROM appointment_report)
