-- Source accounts without an owner, with the number of such rows.
SELECT account_number, count(*) FROM accounts WHERE client_id IS NULL GROUP BY account_number
