-- Appointments naming a customer that does not exist.
SELECT DISTINCT appointment_id, customer_id FROM appointments
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM appt_customers)
