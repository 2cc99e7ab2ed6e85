-- DuckDB statement of what summarize_success returns over the tables of one data folder.
WITH succ AS (
    SELECT t.*, CAST(timezone('America/Los_Angeles', t.completed_time) AS DATE) AS local_date
    FROM task_runs t WHERE t.database_name = 'CORE_PRD_REPORTING' AND t.schema_name = 'FULFILLMENT' AND t.state = 'SUCCEEDED' AND t.completed_time IS NOT NULL
),
notified AS (
    SELECT root_task_id, CAST(timezone('America/Los_Angeles', completed_time) AS DATE) AS d FROM success_ledger
),
cand AS (
    SELECT s.* FROM succ s
    WHERE s.completed_time BETWEEN TIMESTAMPTZ '2024-12-02 08:00:00+00' AND TIMESTAMPTZ '2024-12-03 07:00:00+00'
      AND NOT EXISTS (SELECT 1 FROM notified n WHERE n.d = s.local_date AND (n.root_task_id = s.root_task_id OR n.root_task_id IS NULL))
)
SELECT root_task_id, 'WD1' AS day, max(completed_time) AS completed_time, CAST(count(*) AS BIGINT) AS count_task,
       TIMESTAMPTZ '2024-12-03 07:00:00+00' AS load_time
FROM cand GROUP BY root_task_id
