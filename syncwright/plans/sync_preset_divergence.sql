-- Per key and column, where one as-written run and the specified sync disagree, as text.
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
    SELECT r.*, v.last_name AS sl, v.first_name AS sf, v.appointment_date AS sa, v.modified_date AS sm,
           CASE WHEN r.first_name <> v.first_name THEN 1
                WHEN r.last_name <> v.last_name THEN 2
                WHEN r.customer_id = v.customer_id AND r.last_name = v.last_name AND r.first_name = v.first_name
                     AND r.appointment_date <> v.appointment_date AND r.modified_date <> v.modified_date THEN 4 END AS c
    FROM appointment_report r JOIN v ON r.appointment_id = v.appointment_id
),
w AS (
    SELECT appointment_id, sl, sf, sa, sm,
           CASE WHEN c = 2 THEN sl ELSE last_name END AS wl,
           CASE WHEN c = 1 THEN sf ELSE first_name END AS wf,
           CASE WHEN c = 4 THEN sa ELSE appointment_date END AS wa,
           CASE WHEN c = 4 THEN sm ELSE modified_date END AS wm
    FROM m
)
SELECT appointment_id, 'last_name', sl, wl FROM w WHERE sl IS DISTINCT FROM wl
UNION ALL
SELECT appointment_id, 'first_name', sf, wf FROM w WHERE sf IS DISTINCT FROM wf
UNION ALL
SELECT appointment_id, 'appointment_date', strftime(sa, '%Y-%m-%d'), strftime(wa, '%Y-%m-%d') FROM w WHERE sa IS DISTINCT FROM wa
UNION ALL
SELECT appointment_id, 'modified_date', strftime(sm, '%Y-%m-%d %H:%M:%S.%f'), strftime(wm, '%Y-%m-%d %H:%M:%S.%f') FROM w WHERE sm IS DISTINCT FROM wm
