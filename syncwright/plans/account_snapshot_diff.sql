-- Drift between clean source accounts and the account replica, as a change feed.
WITH clean AS (
    SELECT account_number, any_value(client_id) AS client_id, any_value(account_type) AS account_type,
           any_value(interest_rate) AS interest_rate, any_value(modified_date) AS modified_date
    FROM (SELECT DISTINCT * FROM accounts WHERE account_number IS NOT NULL)
    GROUP BY account_number HAVING count(*) = 1
)
SELECT coalesce(o.account_number, n.account_number),
       CASE WHEN o.account_number IS NULL THEN 'INSERT' WHEN n.account_number IS NULL THEN 'DELETE' ELSE 'UPDATE' END,
       o.client_id, n.client_id, o.account_type, n.account_type, o.interest_rate, n.interest_rate, o.modified_date, n.modified_date
FROM account_report o FULL OUTER JOIN clean n ON o.account_number = n.account_number
WHERE o.account_number IS NULL OR n.account_number IS NULL
   OR o.client_id IS DISTINCT FROM n.client_id OR o.account_type IS DISTINCT FROM n.account_type
   OR o.interest_rate IS DISTINCT FROM n.interest_rate OR o.modified_date IS DISTINCT FROM n.modified_date
