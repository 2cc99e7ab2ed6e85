-- DuckDB statement of what filter_state returns over the tables of one data folder.
SELECT * FROM task_runs WHERE state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
