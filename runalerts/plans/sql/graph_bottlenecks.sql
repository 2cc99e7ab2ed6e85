WITH dates AS (
  SELECT DISTINCT min(CAST(calendar_date AS DATE)) AS local_date
  FROM workday_calendar WHERE workday IN ('1', '2') GROUP BY workday, substr(calendar_date, 1, 7)
), scope AS (
  SELECT DISTINCT * FROM task_runs WHERE database_name = 'CORE_PRD_REPORTING' AND schema_name = 'FULFILLMENT'
), dated AS (
  SELECT s.*, local_date FROM scope s JOIN dates ON CAST(timezone('America/Los_Angeles', completed_time) AS DATE) = local_date
  WHERE root_task_id IN (SELECT root_task_id FROM scope GROUP BY root_task_id HAVING count(DISTINCT name) > 1)
), waits AS (
  SELECT *, coalesce(greatest(date_diff('microsecond', coalesce(
      lag(completed_time) OVER (PARTITION BY root_task_id, local_date ORDER BY completed_time, name, state),
      min(scheduled_time) OVER (PARTITION BY root_task_id, local_date)), completed_time), 0), 0) / 60000000.0 AS wait
  FROM dated
)
SELECT root_task_id, name, count(DISTINCT local_date) AS run_dates, sum(wait) AS wait_minutes,
  coalesce(sum(wait) FILTER (WHERE state <> 'SUCCEEDED'), 0) AS lost_minutes,
  CASE WHEN sum(sum(wait)) OVER (PARTITION BY root_task_id) > 0
    THEN sum(wait) / sum(sum(wait)) OVER (PARTITION BY root_task_id) ELSE 0.0 END AS share
FROM waits GROUP BY root_task_id, name
