-- DuckDB statement of what task_failure_rates returns over the tables of one data folder.
SELECT name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE state <> 'SUCCEEDED') AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE state <> 'SUCCEEDED') AS DOUBLE) / count(*) AS failure_rate
FROM task_runs
WHERE completed_time IS NOT NULL AND state IN ('SUCCEEDED', 'FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
GROUP BY name
