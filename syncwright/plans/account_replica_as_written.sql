-- Legacy account trigger: rate copied while owner and type still match.
WITH f AS (SELECT DISTINCT * FROM account_feed),
a AS (SELECT * FROM f WHERE (struct_extract("before", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("before", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL)) AND (struct_extract("after", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("after", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL))),
u AS (SELECT * FROM a WHERE op = 'UPDATE' AND struct_extract("before", 'client_id') = struct_extract("after", 'client_id')),
m AS (SELECT r.account_number, u.seq, u."after" AS aft
      FROM account_report r JOIN u ON u.account_number = r.account_number
       AND r.client_id = struct_extract(u."before", 'client_id') AND r.account_type = struct_extract(u."before", 'account_type')),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY seq DESC) AS rn FROM m) WHERE rn = 1)
SELECT r.account_number, r.client_id, r.account_type,
       CASE WHEN b.account_number IS NULL THEN r.interest_rate ELSE TRY_CAST(trim(struct_extract(b.aft, 'interest_rate')) AS DECIMAL(4,3)) END,
       CASE WHEN b.account_number IS NULL THEN r.modified_date ELSE struct_extract(b.aft, 'modified_date') END
FROM account_report r LEFT JOIN b ON r.account_number = b.account_number
