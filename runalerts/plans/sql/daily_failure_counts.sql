-- DuckDB statement of what daily_failure_counts returns over the tables of one data folder.
WITH mapping AS (
    SELECT c1, c2 AS db_schema, upper(trim(c1, ' ')) AS task_name,
           CASE WHEN c3 = 'Freight-Operations' THEN c3 ELSE 'Demand-Planning' END AS team
    FROM task_mapping_raw
)
SELECT CAST(timezone('America/Los_Angeles', t.completed_time) AS DATE) AS local_date, m.team, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT t.name) AS BIGINT) AS distinct_tasks
FROM task_runs t JOIN mapping m ON t.name = m.task_name
WHERE t.database_name IN ('CORE_PRD_REPORTING', 'CORE_PRD_ANALYTICS')
      AND t.schema_name IN ('FULFILLMENT', 'DELIVERY')
      AND t.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED') AND t.completed_time IS NOT NULL
GROUP BY 1, 2
