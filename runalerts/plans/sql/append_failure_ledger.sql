-- DuckDB statement of what append_failure_ledger returns over the tables of one data folder.
WITH mapping AS (
    SELECT c1, c2 AS db_schema, upper(trim(c1, ' ')) AS task_name,
           CASE WHEN c3 = 'Freight-Operations' THEN c3 ELSE 'Demand-Planning' END AS team
    FROM task_mapping_raw
),
pending AS (
    SELECT t.query_id, t.database_name, t.schema_name, t.name AS task_name,
           nullif(regexp_extract(t.query_text, '[^.]*$'), '') AS sp_name,
           t.error_code, replace(t.error_message, '''', '') AS error_message,
           t.completed_time, m.team, TIMESTAMPTZ '2024-12-05 07:00:00+00' AS load_time
    FROM task_runs t JOIN mapping m ON t.name = m.task_name
    WHERE t.database_name IN ('CORE_PRD_REPORTING', 'CORE_PRD_ANALYTICS')
      AND t.schema_name IN ('FULFILLMENT', 'DELIVERY')
      AND t.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
      AND t.completed_time BETWEEN TIMESTAMPTZ '2024-12-04 08:00:00+00' AND TIMESTAMPTZ '2024-12-05 07:00:00+00'
      AND t.query_id IS NOT NULL
      AND t.query_id NOT IN (SELECT query_id FROM failure_ledger WHERE query_id IS NOT NULL)
),
numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY query_id, team, database_name, schema_name, task_name, sp_name,
                                   error_code, error_message, completed_time, load_time) AS BIGINT) AS id, *
    FROM pending
)
SELECT * FROM failure_ledger
UNION ALL
SELECT * FROM numbered
