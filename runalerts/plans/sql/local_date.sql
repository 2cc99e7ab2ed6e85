-- DuckDB statement of what local_date returns over the tables of one data folder.
SELECT query_id, completed_time, CAST(timezone('America/Los_Angeles', completed_time) AS DATE) AS local_date FROM task_runs
