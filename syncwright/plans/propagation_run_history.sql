-- For each day, both replicas from all changes committed by then, rebuilt from the fresh load.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT CAST(commit_time AS DATE) AS d FROM holder_feed UNION ALL SELECT CAST(commit_time AS DATE) FROM account_feed)
),
loaded AS (
  SELECT account_number, any_value(client_id) AS client_id
  FROM (SELECT DISTINCT * FROM accounts WHERE account_number IS NOT NULL) GROUP BY account_number HAVING count(*) = 1 AND any_value(client_id) IN (SELECT client_id FROM holders)
),
client_changes AS (SELECT DISTINCT * FROM holder_feed),
account_changes AS (
  SELECT *, (b IS NULL OR coalesce(regexp_full_match(trim(b), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND abs(TRY_CAST(trim(b) AS DECIMAL(38, 3))) < 10, false))
        AND (a IS NULL OR coalesce(regexp_full_match(trim(a), '[+-]?[0-9]+(\.[0-9]{1,3})?') AND abs(TRY_CAST(trim(a) AS DECIMAL(38, 3))) < 10, false)) AS valid
  FROM (SELECT DISTINCT *, "before".interest_rate AS b, "after".interest_rate AS a FROM account_feed)
),
client_last AS (
  SELECT day, client_id, arg_max(op, seq) AS op, count(*) FILTER (op = 'INSERT') > 0 AS inserted
  FROM days JOIN client_changes ON CAST(commit_time AS DATE) <= day GROUP BY ALL
),
clients AS (
  SELECT d.day, h.client_id FROM days d CROSS JOIN holders h ANTI JOIN client_last l ON l.day = d.day AND l.client_id = h.client_id
  UNION ALL
  SELECT day, client_id FROM client_last WHERE op <> 'DELETE' AND (inserted OR client_id IN (SELECT client_id FROM holders))
),
account_last AS (
  SELECT day, account_number, arg_max(op, seq) AS op, count(*) FILTER (op = 'INSERT') > 0 AS inserted,
         arg_max(struct_pack(owner := "after".client_id), seq) FILTER (op = 'INSERT') AS owned
  FROM days JOIN account_changes ON CAST(commit_time AS DATE) <= day WHERE valid GROUP BY ALL
),
replica AS (
  SELECT d.day, a.account_number, a.client_id FROM days d CROSS JOIN loaded a ANTI JOIN account_last l ON l.day = d.day AND l.account_number = a.account_number
  UNION ALL
  SELECT l.day, l.account_number, CASE WHEN l.inserted THEN l.owned.owner ELSE a.client_id END
  FROM account_last l LEFT JOIN loaded a USING (account_number) WHERE l.op <> 'DELETE' AND (l.inserted OR a.account_number IS NOT NULL)
),
sizes AS (
  SELECT d.day, (SELECT count(*) FROM clients c WHERE c.day = d.day) AS client_rows, (SELECT count(*) FROM replica r WHERE r.day = d.day) AS account_rows,
         (SELECT count(*) FROM replica r ANTI JOIN clients c ON c.day = r.day AND c.client_id = r.client_id WHERE r.day = d.day) AS violations
  FROM days d
),
counts AS (
  SELECT d.day,
    (SELECT count(*) FROM client_changes c WHERE CAST(commit_time AS DATE) <= d.day AND (op <> 'UPDATE'
       OR "before".last_name IS DISTINCT FROM "after".last_name OR "before".first_name IS DISTINCT FROM "after".first_name)) AS client_audits,
    (SELECT count(*) FROM account_changes c WHERE CAST(commit_time AS DATE) <= d.day AND valid AND (op <> 'UPDATE'
       OR TRY_CAST(trim(b) AS DECIMAL(4, 3)) IS DISTINCT FROM TRY_CAST(trim(a) AS DECIMAL(4, 3)))) AS account_audits,
    (SELECT count(*) FROM account_changes c WHERE CAST(commit_time AS DATE) <= d.day AND NOT valid) AS rejected
  FROM days d
),
runs AS (
  SELECT *, max(CASE WHEN violations = 0 THEN day END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_published
  FROM sizes JOIN counts USING (day)
)
SELECT strftime(r.day, '%Y-%m-%d') AS run_id, r.client_rows, r.account_rows, r.client_audits - coalesce(p.client_audits, 0) AS client_audit_rows,
       r.account_audits - coalesce(p.account_audits, 0) AS account_audit_rows, r.rejected - coalesce(p.rejected, 0) AS quarantined,
       r.violations, r.violations = 0 AS published
FROM runs r LEFT JOIN counts p ON p.day = r.last_published
