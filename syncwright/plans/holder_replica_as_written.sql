-- Legacy client trigger: replica rows take the after image of their latest update.
WITH f AS (SELECT DISTINCT * FROM holder_feed WHERE op = 'UPDATE'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY seq DESC) AS rn FROM f) WHERE rn = 1)
SELECT r.client_id,
       CASE WHEN l.client_id IS NULL THEN r.last_name ELSE struct_extract(l."after", 'last_name') END,
       CASE WHEN l.client_id IS NULL THEN r.first_name ELSE struct_extract(l."after", 'first_name') END,
       CASE WHEN l.client_id IS NULL THEN r.modified_date ELSE struct_extract(l."after", 'modified_date') END
FROM holder_report r LEFT JOIN l ON r.client_id = l.client_id
