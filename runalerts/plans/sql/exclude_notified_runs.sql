-- DuckDB statement of what exclude_notified_runs returns over the tables of one data folder.
SELECT t.* FROM task_runs t WHERE t.database_name IN ('CORE_PRD_REPORTING', 'CORE_PRD_ANALYTICS')
      AND t.schema_name IN ('FULFILLMENT', 'DELIVERY')
      AND t.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
  AND t.query_id NOT IN (SELECT query_id FROM failure_ledger)
