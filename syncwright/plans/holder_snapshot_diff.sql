-- Change feed taking the client replica to the client source snapshot.
SELECT coalesce(o.client_id, n.client_id),
       CASE WHEN o.client_id IS NULL THEN 'INSERT' WHEN n.client_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END,
       o.last_name, n.last_name, o.first_name, n.first_name, o.modified_date, n.modified_date
FROM holder_report o FULL OUTER JOIN holders n ON o.client_id = n.client_id
WHERE o.client_id IS NULL OR n.client_id IS NULL
   OR o.last_name IS DISTINCT FROM n.last_name OR o.first_name IS DISTINCT FROM n.first_name
   OR o.modified_date IS DISTINCT FROM n.modified_date
