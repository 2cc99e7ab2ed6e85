-- DuckDB statement of what strip_quotes returns over the tables of one data folder.
SELECT query_id, replace(error_message, '''', '') AS error_message FROM task_runs
