-- DuckDB statement of what graph_daily_success_counts returns over the tables of one data folder.
SELECT root_task_id, CAST(timezone('America/Los_Angeles', completed_time) AS DATE) AS local_date,
       CAST(count(*) FILTER (WHERE state = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')) AS BIGINT) AS failed,
       CAST(count(DISTINCT name) FILTER (WHERE state = 'SUCCEEDED') AS BIGINT) AS distinct_succeeded_tasks,
       max(completed_time) FILTER (WHERE state = 'SUCCEEDED') AS last_success
FROM task_runs WHERE completed_time IS NOT NULL GROUP BY 1, 2
