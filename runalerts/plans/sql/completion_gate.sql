-- DuckDB statement of what completion_gate returns over the tables of one data folder.
WITH succ AS (
    SELECT t.*, CAST(timezone('America/Los_Angeles', t.completed_time) AS DATE) AS local_date
    FROM task_runs t WHERE t.database_name = 'CORE_PRD_REPORTING' AND t.schema_name = 'FULFILLMENT' AND t.state = 'SUCCEEDED' AND t.completed_time IS NOT NULL
)
SELECT root_task_id, local_date, CAST(count(*) AS BIGINT) AS success_count, count(*) = 8 AS passed
FROM succ GROUP BY root_task_id, local_date
