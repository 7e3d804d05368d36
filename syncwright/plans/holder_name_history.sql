-- Versions of client names from each insert or update until the next change.
WITH f AS (SELECT DISTINCT * FROM holder_feed),
h AS (SELECT *, lead(commit_time) OVER (PARTITION BY client_id ORDER BY seq) AS valid_to FROM f)
SELECT seq, client_id, commit_time, valid_to, struct_extract("after", 'last_name'), struct_extract("after", 'first_name')
FROM h WHERE op IN ('INSERT', 'UPDATE')
