-- Flat, typed, duplicate-free accepted account feed.
WITH f AS (SELECT DISTINCT * FROM account_feed),
a AS (SELECT * FROM f WHERE (struct_extract("before", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("before", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL)) AND (struct_extract("after", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("after", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL)))
SELECT seq, op, account_number,
       struct_extract("before", 'client_id'), struct_extract("before", 'account_type'), TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)), struct_extract("before", 'modified_date'),
       struct_extract("after", 'client_id'), struct_extract("after", 'account_type'), TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)), struct_extract("after", 'modified_date'), commit_time, arrival_time
FROM a
