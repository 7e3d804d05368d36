-- Versions of each account from each accepted insert or update until the next change.
WITH f AS (SELECT DISTINCT * FROM account_feed),
a AS (SELECT * FROM f WHERE (struct_extract("before", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("before", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL)) AND (struct_extract("after", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("after", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL))),
h AS (SELECT *, lead(commit_time) OVER (PARTITION BY account_number ORDER BY seq) AS valid_to FROM a)
SELECT seq, account_number, commit_time, valid_to, struct_extract("after", 'client_id'), struct_extract("after", 'account_type'), TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3))
FROM h WHERE op IN ('INSERT', 'UPDATE')
