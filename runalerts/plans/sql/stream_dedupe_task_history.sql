-- DuckDB statement of what stream_dedupe_task_history returns over the tables of one data folder.
SELECT DISTINCT query_id, name, root_task_id, database_name, schema_name, state, query_text, error_code, error_message, completed_time, scheduled_time FROM task_runs
