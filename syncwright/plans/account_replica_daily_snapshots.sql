-- One account replica per day of the feed's span: all accepted changes committed by the end of that day.
WITH f AS (SELECT DISTINCT * FROM account_feed),
a AS (SELECT *, CAST(commit_time AS DATE) AS day FROM f WHERE (struct_extract("before", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("before", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("before", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL)) AND (struct_extract("after", 'interest_rate') IS NULL OR (regexp_full_match(trim(struct_extract("after", 'interest_rate')), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(trim(struct_extract("after", 'interest_rate')) AS DECIMAL(4,3)) IS NOT NULL))),
days AS (SELECT CAST(d AS DATE) AS d FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM (SELECT CAST(commit_time AS DATE) AS day FROM f))),
ad AS (SELECT days.d, a.* FROM days JOIN a ON a.day <= days.d),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, account_number ORDER BY seq DESC) AS rn FROM ad) WHERE rn = 1),
ins AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, account_number ORDER BY seq DESC) AS rn FROM ad WHERE op = 'INSERT') WHERE rn = 1)
SELECT days.d, r.*
FROM days CROSS JOIN account_report r
WHERE NOT EXISTS (SELECT 1 FROM ad WHERE ad.d = days.d AND ad.account_number = r.account_number)
UNION ALL
SELECT l.d, l.account_number,
       CASE WHEN i.account_number IS NOT NULL THEN struct_extract(i."after", 'client_id') ELSE r.client_id END,
       CASE WHEN i.account_number IS NOT NULL THEN struct_extract(i."after", 'account_type') ELSE r.account_type END,
       TRY_CAST(trim(struct_extract(l."after", 'interest_rate')) AS DECIMAL(4,3)),
       struct_extract(l."after", 'modified_date')
FROM last l
LEFT JOIN ins i ON i.d = l.d AND i.account_number = l.account_number
LEFT JOIN account_report r ON r.account_number = l.account_number
WHERE l.op <> 'DELETE' AND (r.account_number IS NOT NULL OR i.account_number IS NOT NULL)
