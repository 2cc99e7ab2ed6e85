WITH labels AS (
  SELECT 'WD' || workday AS day, min(CAST(calendar_date AS DATE)) AS calendar_date
  FROM workday_calendar WHERE workday IN ('1', '2') GROUP BY workday, substr(calendar_date, 1, 7)
), scope AS (
  SELECT root_task_id, name, state, CAST(timezone('America/Los_Angeles', completed_time) AS DATE) AS calendar_date
  FROM task_runs WHERE database_name = 'CORE_PRD_REPORTING' AND schema_name = 'FULFILLMENT'
), members AS (
  SELECT DISTINCT root_task_id, name FROM scope
), days AS (
  SELECT root_task_id, calendar_date, day, count(*) FILTER (WHERE state = 'SUCCEEDED') AS success_count
  FROM scope JOIN labels USING (calendar_date) GROUP BY root_task_id, calendar_date, day
), by_name AS (
  SELECT d.root_task_id, d.calendar_date, d.day, d.success_count, m.name,
    (SELECT count(*) FROM scope s WHERE s.root_task_id = d.root_task_id AND s.calendar_date = d.calendar_date
      AND s.name = m.name AND s.state = 'SUCCEEDED') AS n
  FROM days d JOIN members m USING (root_task_id) WHERE d.success_count <> 8
)
SELECT root_task_id, calendar_date, day, success_count, count(*) AS tasks,
  coalesce(list(name ORDER BY name) FILTER (WHERE n = 0), []) AS missing_tasks,
  coalesce(list(name ORDER BY name) FILTER (WHERE n > 1), []) AS repeated_tasks
FROM by_name GROUP BY root_task_id, calendar_date, day, success_count HAVING count(*) > 1
