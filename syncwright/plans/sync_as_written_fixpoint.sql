-- Report after rerunning the as-written merge until stable, with the run each row settled in.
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
r0 AS (
    SELECT r.appointment_id, r.customer_id, r.last_name, r.first_name, r.appointment_date, r.modified_date, 0 AS settled,
           v.customer_id AS sc, v.last_name AS sl, v.first_name AS sf, v.appointment_date AS sa, v.modified_date AS sm
    FROM appointment_report r JOIN v ON r.appointment_id = v.appointment_id
),
r1 AS (
    SELECT appointment_id, customer_id,
           CASE WHEN c = 2 THEN sl ELSE last_name END AS last_name,
           CASE WHEN c = 1 THEN sf ELSE first_name END AS first_name,
           CASE WHEN c = 4 THEN sa ELSE appointment_date END AS appointment_date,
           CASE WHEN c = 4 THEN sm ELSE modified_date END AS modified_date,
           CASE WHEN c IS NOT NULL THEN 1 ELSE settled END AS settled,
           sc, sl, sf, sa, sm
    FROM (SELECT *, CASE WHEN first_name <> sf THEN 1
                         WHEN last_name <> sl THEN 2
                         WHEN customer_id = sc AND last_name = sl AND first_name = sf
                              AND appointment_date <> sa AND modified_date <> sm THEN 4 END AS c
          FROM r0)
),
r2 AS (
    SELECT appointment_id, customer_id,
           CASE WHEN c = 2 THEN sl ELSE last_name END AS last_name,
           CASE WHEN c = 1 THEN sf ELSE first_name END AS first_name,
           CASE WHEN c = 4 THEN sa ELSE appointment_date END AS appointment_date,
           CASE WHEN c = 4 THEN sm ELSE modified_date END AS modified_date,
           CASE WHEN c IS NOT NULL THEN 2 ELSE settled END AS settled,
           sc, sl, sf, sa, sm
    FROM (SELECT *, CASE WHEN first_name <> sf THEN 1
                         WHEN last_name <> sl THEN 2
                         WHEN customer_id = sc AND last_name = sl AND first_name = sf
                              AND appointment_date <> sa AND modified_date <> sm THEN 4 END AS c
          FROM r1)
),
r3 AS (
    SELECT appointment_id, customer_id,
           CASE WHEN c = 2 THEN sl ELSE last_name END AS last_name,
           CASE WHEN c = 1 THEN sf ELSE first_name END AS first_name,
           CASE WHEN c = 4 THEN sa ELSE appointment_date END AS appointment_date,
           CASE WHEN c = 4 THEN sm ELSE modified_date END AS modified_date,
           CASE WHEN c IS NOT NULL THEN 3 ELSE settled END AS settled,
           sc, sl, sf, sa, sm
    FROM (SELECT *, CASE WHEN first_name <> sf THEN 1
                         WHEN last_name <> sl THEN 2
                         WHEN customer_id = sc AND last_name = sl AND first_name = sf
                              AND appointment_date <> sa AND modified_date <> sm THEN 4 END AS c
          FROM r2)
),
r4 AS (
    SELECT appointment_id, customer_id,
           CASE WHEN c = 2 THEN sl ELSE last_name END AS last_name,
           CASE WHEN c = 1 THEN sf ELSE first_name END AS first_name,
           CASE WHEN c = 4 THEN sa ELSE appointment_date END AS appointment_date,
           CASE WHEN c = 4 THEN sm ELSE modified_date END AS modified_date,
           CASE WHEN c IS NOT NULL THEN 4 ELSE settled END AS settled,
           sc, sl, sf, sa, sm
    FROM (SELECT *, CASE WHEN first_name <> sf THEN 1
                         WHEN last_name <> sl THEN 2
                         WHEN customer_id = sc AND last_name = sl AND first_name = sf
                              AND appointment_date <> sa AND modified_date <> sm THEN 4 END AS c
          FROM r3)
)
SELECT appointment_id, customer_id, last_name, first_name, appointment_date, modified_date, settled FROM r4
UNION ALL
SELECT v.*, 1 FROM v WHERE v.appointment_id NOT IN (SELECT appointment_id FROM appointment_report)
