-- Account changes overtaken by a newer change of the same account that arrived earlier.
WITH f AS (SELECT DISTINCT seq, account_number, commit_time, arrival_time FROM account_feed)
SELECT c.seq, c.account_number, c.commit_time, c.arrival_time, max(d.seq)
FROM f c JOIN f d ON c.account_number = d.account_number AND d.seq > c.seq AND d.arrival_time < c.arrival_time
GROUP BY c.seq, c.account_number, c.commit_time, c.arrival_time
