-- Account numbers that are NULL or on several rows.
SELECT account_number, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM accounts GROUP BY ALL) AS per_row
GROUP BY account_number
HAVING sum(n) > 1 OR account_number IS NULL
