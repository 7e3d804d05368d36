-- Client deletions of clients that still own accounts.
WITH f AS (SELECT DISTINCT * FROM holder_feed WHERE op = 'DELETE')
SELECT f.seq, f.client_id, count(DISTINCT a.account_number)
FROM f JOIN accounts a ON a.client_id = f.client_id
GROUP BY f.seq, f.client_id
