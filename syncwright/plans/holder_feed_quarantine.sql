-- Client changes whose images do not fit their op, or whose new names are too long.
WITH f AS (SELECT DISTINCT * FROM holder_feed),
q AS (SELECT seq, client_id, op,
             CASE WHEN NOT ((op = 'INSERT' AND "before" IS NULL AND "after" IS NOT NULL)
                         OR (op = 'UPDATE' AND "before" IS NOT NULL AND "after" IS NOT NULL)
                         OR (op = 'DELETE' AND "before" IS NOT NULL AND "after" IS NULL)) THEN 'bad_image'
                  WHEN length(struct_extract("after", 'last_name')) > 50 OR length(struct_extract("after", 'first_name')) > 50 THEN 'too_long'
             END AS reason
      FROM f)
SELECT * FROM q WHERE reason IS NOT NULL
