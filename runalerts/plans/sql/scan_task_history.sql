-- DuckDB statement of what scan_task_history returns over the tables of one data folder.
SELECT query_id, name, database_name, schema_name, state, query_text, error_code, error_message, completed_time FROM task_runs
