-- DuckDB statement of what scan_failure_ledger returns over the tables of one data folder.
SELECT * FROM failure_ledger
