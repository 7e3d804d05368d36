-- Person names longer than fifty characters.
SELECT DISTINCT 'appt_customers', customer_id, 'last_name', last_name, length(last_name) FROM appt_customers WHERE length(last_name) > 50
UNION ALL
SELECT DISTINCT 'appt_customers', customer_id, 'first_name', first_name, length(first_name) FROM appt_customers WHERE length(first_name) > 50
UNION ALL
SELECT DISTINCT 'holders', client_id, 'last_name', last_name, length(last_name) FROM holders WHERE length(last_name) > 50
UNION ALL
SELECT DISTINCT 'holders', client_id, 'first_name', first_name, length(first_name) FROM holders WHERE length(first_name) > 50
UNION ALL
SELECT DISTINCT 'holder_report', client_id, 'last_name', last_name, length(last_name) FROM holder_report WHERE length(last_name) > 50
UNION ALL
SELECT DISTINCT 'holder_report', client_id, 'first_name', first_name, length(first_name) FROM holder_report WHERE length(first_name) > 50
