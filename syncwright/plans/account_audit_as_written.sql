-- Legacy account audit trigger: accepted owner-preserving updates, action 'U' padded to six.
WITH f AS (SELECT DISTINCT * FROM account_feed),
a AS (SELECT * FROM f WHERE (struct_extract("before", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("before", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL)) AND (struct_extract("after", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("after", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL))),
c AS (SELECT * FROM a WHERE op = 'UPDATE' AND struct_extract("before", 'client_id') = struct_extract("after", 'client_id'))
SELECT row_number() OVER (ORDER BY seq), seq, account_number,
       struct_extract("after", 'client_id'), struct_extract("after", 'account_type'), TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)), TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)), 'U     ', TIMESTAMP '2024-04-01 00:00:00'
FROM c
