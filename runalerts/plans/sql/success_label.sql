-- DuckDB statement of what success_label returns over the tables of one data folder.
SELECT id, day, day || ' Updated4' AS message_type FROM success_ledger
