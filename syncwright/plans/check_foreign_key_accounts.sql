-- Source accounts whose owner is not a known client.
SELECT DISTINCT account_number, client_id FROM accounts
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM holders)
