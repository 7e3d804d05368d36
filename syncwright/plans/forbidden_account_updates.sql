-- Account updates that change the owner or the type.
WITH f AS (SELECT DISTINCT * FROM account_feed WHERE op = 'UPDATE')
SELECT seq, account_number, 'client_id', CAST(struct_extract("before", 'client_id') AS VARCHAR), CAST(struct_extract("after", 'client_id') AS VARCHAR)
FROM f WHERE struct_extract("before", 'client_id') IS DISTINCT FROM struct_extract("after", 'client_id')
UNION ALL
SELECT seq, account_number, 'account_type', struct_extract("before", 'account_type'), struct_extract("after", 'account_type')
FROM f WHERE struct_extract("before", 'account_type') IS DISTINCT FROM struct_extract("after", 'account_type')
