-- Account replica plus the whole source account table, as a multiset.
SELECT * FROM account_report UNION ALL SELECT * FROM accounts
