-- DuckDB statement of what filter_scope returns over the tables of one data folder.
SELECT * FROM task_runs WHERE database_name IN ('CORE_PRD_REPORTING', 'CORE_PRD_ANALYTICS') AND schema_name IN ('FULFILLMENT', 'DELIVERY')
