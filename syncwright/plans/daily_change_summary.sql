-- Changes per feed, commit day and operation.
SELECT 'holder_feed', CAST(commit_time AS DATE), op, count(*)
FROM (SELECT DISTINCT seq, op, commit_time FROM holder_feed) GROUP BY ALL
UNION ALL
SELECT 'account_feed', CAST(commit_time AS DATE), op, count(*)
FROM (SELECT DISTINCT seq, op, commit_time FROM account_feed) GROUP BY ALL
