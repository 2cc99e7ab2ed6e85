-- DuckDB statement of what sanitize_error returns over the tables of one data folder.
SELECT query_id, regexp_replace(error_message, '[^a-zA-Z, ._]+', '', 'g') AS message_text FROM task_runs
