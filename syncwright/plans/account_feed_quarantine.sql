-- Account changes rejected for inconsistent images or invalid rate text.
WITH f AS (SELECT DISTINCT * FROM account_feed),
q AS (SELECT seq, account_number, op,
             CASE WHEN NOT ((op = 'INSERT' AND "before" IS NULL AND "after" IS NOT NULL)
                         OR (op = 'UPDATE' AND "before" IS NOT NULL AND "after" IS NOT NULL)
                         OR (op = 'DELETE' AND "before" IS NOT NULL AND "after" IS NULL)) THEN 'bad_image'
                  WHEN NOT ((struct_extract("before", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("before", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL)) AND (struct_extract("after", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("after", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL))) THEN 'bad_rate'
             END AS reason
      FROM f)
SELECT * FROM q WHERE reason IS NOT NULL
