-- Legacy client audit trigger: every update, action 'u' padded to six.
WITH f AS (SELECT DISTINCT * FROM holder_feed WHERE op = 'UPDATE')
SELECT row_number() OVER (ORDER BY seq), seq, client_id,
       struct_extract("after", 'last_name'), struct_extract("before", 'last_name'), struct_extract("after", 'first_name'), struct_extract("before", 'first_name'),
       'u     ', TIMESTAMP '2024-04-01 00:00:00'
FROM f
