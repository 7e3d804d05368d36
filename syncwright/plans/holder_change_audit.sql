-- Client audit: inserts, deletes and name-changing updates, numbered by seq.
WITH f AS (SELECT DISTINCT * FROM holder_feed),
c AS (SELECT * FROM f WHERE op IN ('INSERT', 'DELETE')
      OR (op = 'UPDATE' AND (struct_extract("before", 'last_name') IS DISTINCT FROM struct_extract("after", 'last_name')
                             OR struct_extract("before", 'first_name') IS DISTINCT FROM struct_extract("after", 'first_name'))))
SELECT row_number() OVER (ORDER BY seq), seq, client_id,
       struct_extract("after", 'last_name'), struct_extract("before", 'last_name'), struct_extract("after", 'first_name'), struct_extract("before", 'first_name'),
       op, TIMESTAMP '2024-04-01 00:00:00'
FROM c
