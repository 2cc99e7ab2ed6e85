-- DuckDB statement of what init_ledgers returns over the tables of one data folder.
SELECT 'failure_ledger' AS ledger, CAST(count(*) AS BIGINT) AS row_count FROM failure_ledger
UNION ALL
SELECT 'success_ledger', CAST(count(*) AS BIGINT) FROM success_ledger
