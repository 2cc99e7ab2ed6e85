-- DuckDB statement of what classify_team returns over the tables of one data folder.
SELECT c1, c3, CASE WHEN c3 = 'Freight-Operations' THEN c3 ELSE 'Demand-Planning' END AS team FROM task_mapping_raw
