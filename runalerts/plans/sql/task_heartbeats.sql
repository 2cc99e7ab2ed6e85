WITH starts AS (
  SELECT DISTINCT database_name, schema_name, name, scheduled_time
  FROM task_runs WHERE scheduled_time <= TIMESTAMPTZ '2024-12-05 07:00:00+00'
), gaps AS (
  SELECT *, date_diff('microsecond',
    lag(scheduled_time) OVER (PARTITION BY database_name, schema_name, name ORDER BY scheduled_time), scheduled_time) AS gap
  FROM starts
), beats AS (
  SELECT database_name, schema_name, name, max(scheduled_time) AS last_scheduled, max(gap) AS gap,
    date_diff('microsecond', max(scheduled_time), TIMESTAMPTZ '2024-12-05 07:00:00+00') AS silent
  FROM gaps GROUP BY database_name, schema_name, name
)
SELECT database_name, schema_name, name, last_scheduled, gap / 60000000.0 AS longest_gap_minutes,
  silent / 60000000.0 AS silent_minutes, coalesce(silent > gap, false) AS overdue
FROM beats
