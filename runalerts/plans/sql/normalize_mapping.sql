-- DuckDB statement of what normalize_mapping returns over the tables of one data folder.
SELECT c1, upper(trim(c1, ' ')) AS task_name, c2 AS db_schema FROM task_mapping_raw
