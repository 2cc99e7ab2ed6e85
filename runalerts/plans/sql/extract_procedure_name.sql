-- DuckDB statement of what extract_procedure_name returns over the tables of one data folder.
SELECT t.query_id, t.query_text, nullif(regexp_extract(t.query_text, '[^.]*$'), '') AS sp_name FROM task_runs t
