-- Account audit: accepted inserts, deletes and rate-changing updates, numbered by seq.
WITH f AS (SELECT DISTINCT * FROM account_feed),
a AS (SELECT * FROM f WHERE (struct_extract("before", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("before", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL)) AND (struct_extract("after", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("after", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL))),
c AS (SELECT * FROM a WHERE op IN ('INSERT', 'DELETE') OR (op = 'UPDATE' AND TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)) IS DISTINCT FROM TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3))))
SELECT row_number() OVER (ORDER BY seq), seq, account_number,
       CASE WHEN op = 'DELETE' THEN struct_extract("before", 'client_id') ELSE struct_extract("after", 'client_id') END,
       CASE WHEN op = 'DELETE' THEN struct_extract("before", 'account_type') ELSE struct_extract("after", 'account_type') END,
       TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)), TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)), op, TIMESTAMP '2024-04-01 00:00:00'
FROM c
