-- Account types longer than ten characters in source and replica.
SELECT DISTINCT 'accounts', account_number, 'account_type', account_type, length(account_type)
FROM accounts WHERE length(account_type) > 10
UNION ALL
SELECT DISTINCT 'account_report', account_number, 'account_type', account_type, length(account_type)
FROM account_report WHERE length(account_type) > 10
