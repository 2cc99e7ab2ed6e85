WITH failed AS (
  SELECT DISTINCT * FROM task_runs WHERE state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
)
SELECT regexp_replace(regexp_replace(split_part(error_message, chr(10), 1), '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g') AS cause,
  count(*) AS failures, count(DISTINCT (database_name, schema_name, name)) AS tasks,
  min(completed_time) AS first_seen, max(completed_time) AS last_seen
FROM failed GROUP BY 1
