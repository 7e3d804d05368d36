-- Accounts after setting client 3's interest rate to 0.23.
SELECT account_number, client_id, account_type,
       CASE WHEN client_id = 3 THEN CAST('0.23' AS DECIMAL(4,3)) ELSE interest_rate END, modified_date
FROM accounts
