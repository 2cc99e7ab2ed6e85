WITH runs AS (
  SELECT DISTINCT * FROM task_runs WHERE state <> 'SKIPPED' AND scheduled_time < completed_time
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(scheduled_time)), max(completed_time), INTERVAL 1 HOUR)) AS hour_start FROM runs
), under_way AS (
  SELECT h.hour_start, greatest(r.scheduled_time, h.hour_start) AS b, least(r.completed_time, h.hour_start + INTERVAL 1 HOUR) AS e
  FROM hours h JOIN runs r ON r.scheduled_time < h.hour_start + INTERVAL 1 HOUR AND r.completed_time > h.hour_start
), levels AS (
  SELECT hour_start, moment, sum(sum(change)) OVER (PARTITION BY hour_start ORDER BY moment) AS level
  FROM (SELECT hour_start, b AS moment, 1 AS change FROM under_way UNION ALL SELECT hour_start, e, -1 FROM under_way)
  GROUP BY hour_start, moment
)
SELECT hour_start, CAST((SELECT max(level) FROM levels l WHERE l.hour_start = u.hour_start) AS BIGINT) AS peak_runs,
  sum(date_diff('microsecond', b, e)) / 60000000.0 AS run_minutes
FROM under_way u GROUP BY hour_start
