-- Appointment ids that are NULL or on several rows.
SELECT appointment_id, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM appointments GROUP BY ALL) AS per_row
GROUP BY appointment_id
HAVING sum(n) > 1 OR appointment_id IS NULL
