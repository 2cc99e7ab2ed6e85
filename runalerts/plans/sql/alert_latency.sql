-- DuckDB statement of what alert_latency returns over the tables of one data folder.
WITH mapping AS (
    SELECT c1, c2 AS db_schema, upper(trim(c1, ' ')) AS task_name,
           CASE WHEN c3 = 'Freight-Operations' THEN c3 ELSE 'Demand-Planning' END AS team
    FROM task_mapping_raw
),
f AS (
    SELECT t.query_id, t.name AS task_name, m.team, t.completed_time, CAST(timezone('America/Los_Angeles', t.completed_time) AS DATE) AS local_date
    FROM task_runs t JOIN mapping m ON t.name = m.task_name
    WHERE t.database_name IN ('CORE_PRD_REPORTING', 'CORE_PRD_ANALYTICS')
      AND t.schema_name IN ('FULFILLMENT', 'DELIVERY')
      AND t.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED') AND t.completed_time IS NOT NULL
),
p AS (SELECT DISTINCT poll_time, CAST(timezone('America/Los_Angeles', poll_time) AS DATE) AS d FROM poll_times WHERE poll_time IS NOT NULL),
b AS (
    SELECT f.*, (SELECT min(p.poll_time) FROM p WHERE p.d = f.local_date AND p.poll_time >= f.completed_time) AS notified_at
    FROM f
)
SELECT team, strftime(local_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE notified_at IS NULL) AS BIGINT) AS missed,
       avg(epoch_us(notified_at) - epoch_us(completed_time)) / 60000000.0 AS avg_delay_minutes,
       max(epoch_us(notified_at) - epoch_us(completed_time)) / 60000000.0 AS max_delay_minutes
FROM b GROUP BY 1, 2
