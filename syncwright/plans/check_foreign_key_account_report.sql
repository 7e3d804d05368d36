-- Replica accounts whose owner is missing from the client replica.
SELECT account_number, client_id FROM account_report a
WHERE NOT EXISTS (SELECT 1 FROM holder_report h WHERE h.client_id = a.client_id)
