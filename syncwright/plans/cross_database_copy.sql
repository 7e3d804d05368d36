-- The copied accounts table, row for row.
SELECT * FROM accounts
