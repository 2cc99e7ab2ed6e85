WITH reports AS (
  SELECT DISTINCT team, database_name, schema_name, task_name, query_id, completed_time
  FROM failure_ledger WHERE query_id IS NOT NULL
), successes AS (
  SELECT DISTINCT database_name, schema_name, name AS task_name, completed_time AS recovered_at
  FROM task_runs WHERE state = 'SUCCEEDED' AND completed_time IS NOT NULL
), met AS (
  SELECT r.*, (SELECT min(s.recovered_at) FROM successes s
    WHERE s.database_name = r.database_name AND s.schema_name = r.schema_name AND s.task_name = r.task_name
      AND s.recovered_at > r.completed_time) AS recovered_at
  FROM reports r
)
SELECT team, database_name, schema_name, task_name, recovered_at, count(DISTINCT query_id) AS failures,
  min(completed_time) AS first_failure,
  date_diff('microsecond', min(completed_time), recovered_at) / 60000000.0 AS down_minutes
FROM met GROUP BY team, database_name, schema_name, task_name, recovered_at
