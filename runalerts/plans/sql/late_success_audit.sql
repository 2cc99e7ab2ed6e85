WITH labels AS (
  SELECT 'WD' || workday AS day, min(CAST(calendar_date AS DATE)) AS calendar_date
  FROM workday_calendar WHERE workday IN ('1', '2') GROUP BY workday, substr(calendar_date, 1, 7)
), runs AS (
  SELECT root_task_id, query_id, CAST(timezone('America/Los_Angeles', completed_time) AS DATE) AS calendar_date, min(completed_time) AS completed_time
  FROM task_runs
  WHERE database_name = 'CORE_PRD_REPORTING' AND schema_name = 'FULFILLMENT' AND state = 'SUCCEEDED'
    AND query_id IS NOT NULL AND completed_time IS NOT NULL
  GROUP BY 1, 2, 3
), arrived AS (
  SELECT r.*, l.day,
    coalesce((SELECT min(d.delivered_at) FROM late_deliveries d WHERE d.query_id = r.query_id AND NOT d.repeated), r.completed_time) AS arrived_at
  FROM runs r JOIN labels l USING (calendar_date)
), counts AS (
  SELECT root_task_id, calendar_date, day,
    count(*) FILTER (WHERE CAST(timezone('America/Los_Angeles', arrived_at) AS DATE) <= calendar_date) AS seen_count,
    count(*) AS final_count, max(arrived_at) AS settled_at
  FROM arrived GROUP BY root_task_id, calendar_date, day
)
SELECT root_task_id, calendar_date, day, seen_count, final_count,
  CASE WHEN final_count = 8 THEN 'lost' ELSE 'premature' END AS outcome, settled_at
FROM counts WHERE (seen_count = 8) <> (final_count = 8)
