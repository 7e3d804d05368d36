-- Account replica resynchronized from clean source accounts; only rate and date update.
WITH clean AS (
    SELECT account_number, any_value(client_id) AS client_id, any_value(account_type) AS account_type,
           any_value(interest_rate) AS interest_rate, any_value(modified_date) AS modified_date
    FROM (SELECT DISTINCT * FROM accounts WHERE account_number IS NOT NULL)
    GROUP BY account_number HAVING count(*) = 1
)
SELECT r.account_number, r.client_id, r.account_type, c.interest_rate, c.modified_date
FROM account_report r JOIN clean c ON r.account_number = c.account_number
UNION ALL
SELECT c.* FROM clean c
WHERE c.client_id IS NOT NULL AND c.account_number NOT IN (SELECT account_number FROM account_report)
