-- DuckDB statement of what unmapped_failures returns over the tables of one data folder.
WITH mapping AS (
    SELECT c1, c2 AS db_schema, upper(trim(c1, ' ')) AS task_name,
           CASE WHEN c3 = 'Freight-Operations' THEN c3 ELSE 'Demand-Planning' END AS team
    FROM task_mapping_raw
)
SELECT t.name, CAST(count(*) AS BIGINT) AS failures, min(t.completed_time) AS first_failure, max(t.completed_time) AS last_failure
FROM task_runs t
WHERE t.database_name IN ('CORE_PRD_REPORTING', 'CORE_PRD_ANALYTICS')
      AND t.schema_name IN ('FULFILLMENT', 'DELIVERY')
      AND t.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED') AND t.completed_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM mapping m WHERE m.task_name = t.name)
GROUP BY t.name
