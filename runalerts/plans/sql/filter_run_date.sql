-- DuckDB statement of what filter_run_date returns over the tables of one data folder.
SELECT * FROM task_runs WHERE completed_time BETWEEN TIMESTAMPTZ '2024-12-04 08:00:00+00' AND TIMESTAMPTZ '2024-12-05 07:00:00+00'
