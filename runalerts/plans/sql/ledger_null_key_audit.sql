-- DuckDB statement of what ledger_null_key_audit returns over the tables of one data folder.
SELECT * FROM failure_ledger WHERE query_id IS NULL
