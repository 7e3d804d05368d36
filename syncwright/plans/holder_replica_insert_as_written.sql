-- Client replica plus the whole client table, as a multiset.
SELECT * FROM holder_report UNION ALL SELECT * FROM holders
