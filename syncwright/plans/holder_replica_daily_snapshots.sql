-- One client replica per day of the client feed's span: all changes committed by the end of that day.
WITH f AS (SELECT DISTINCT *, CAST(commit_time AS DATE) AS day FROM holder_feed),
days AS (SELECT CAST(d AS DATE) AS d FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM f)),
fd AS (SELECT days.d, f.* FROM days JOIN f ON f.day <= days.d),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, client_id ORDER BY seq DESC) AS rn FROM fd) WHERE rn = 1)
SELECT days.d, r.*
FROM days CROSS JOIN holder_report r
WHERE NOT EXISTS (SELECT 1 FROM fd WHERE fd.d = days.d AND fd.client_id = r.client_id)
UNION ALL
SELECT l.d, l.client_id, struct_extract(l."after", 'last_name'), struct_extract(l."after", 'first_name'), struct_extract(l."after", 'modified_date')
FROM last l
WHERE l.op <> 'DELETE'
  AND (l.client_id IN (SELECT client_id FROM holder_report)
       OR EXISTS (SELECT 1 FROM fd WHERE fd.d = l.d AND fd.client_id = l.client_id AND fd.op = 'INSERT'))
