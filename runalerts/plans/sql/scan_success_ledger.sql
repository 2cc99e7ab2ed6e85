-- DuckDB statement of what scan_success_ledger returns over the tables of one data folder.
SELECT * FROM success_ledger
