WITH failures AS (
  SELECT DISTINCT query_id, database_name, schema_name, name AS task_name, state, completed_time
  FROM task_runs
  WHERE database_name IN ('CORE_PRD_REPORTING', 'CORE_PRD_ANALYTICS') AND schema_name IN ('FULFILLMENT', 'DELIVERY')
    AND state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
    AND completed_time < TIMESTAMPTZ '2024-12-01 00:00:00+00'
    AND name IN (SELECT upper(trim(c1, ' ')) FROM task_mapping_raw WHERE c1 IS NOT NULL)
    AND (query_id IS NULL OR query_id NOT IN (SELECT query_id FROM failure_ledger WHERE query_id IS NOT NULL))
), known AS (
  SELECT f.*,
    (SELECT max(p.poll_time) FROM poll_times p WHERE p.poll_time >= f.completed_time
      AND CAST(timezone('America/Los_Angeles', p.poll_time) AS DATE) = CAST(timezone('America/Los_Angeles', f.completed_time) AS DATE)
    ) AS last_poll,
    coalesce((SELECT min(d.delivered_at) FROM late_deliveries d WHERE d.query_id = f.query_id AND NOT d.repeated), f.completed_time) AS arrival
  FROM failures f
)
SELECT query_id, database_name, schema_name, task_name, state, completed_time,
  CASE WHEN query_id IS NULL THEN 'no_run_id' WHEN last_poll IS NULL THEN 'polling_gap'
    WHEN last_poll < arrival THEN 'late_delivery' ELSE 'not_reported' END AS reason
FROM known
