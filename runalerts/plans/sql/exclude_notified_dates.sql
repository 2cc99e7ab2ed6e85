-- DuckDB statement of what exclude_notified_dates returns over the tables of one data folder.
WITH succ AS (
    SELECT t.*, CAST(timezone('America/Los_Angeles', t.completed_time) AS DATE) AS local_date
    FROM task_runs t WHERE t.database_name = 'CORE_PRD_REPORTING' AND t.schema_name = 'FULFILLMENT' AND t.state = 'SUCCEEDED' AND t.completed_time IS NOT NULL
),
notified AS (
    SELECT root_task_id, CAST(timezone('America/Los_Angeles', completed_time) AS DATE) AS d FROM success_ledger
)
SELECT s.query_id, s.name, s.root_task_id, s.completed_time, s.local_date FROM succ s
WHERE NOT EXISTS (SELECT 1 FROM notified n WHERE n.d = s.local_date AND (n.root_task_id = s.root_task_id OR n.root_task_id IS NULL))
