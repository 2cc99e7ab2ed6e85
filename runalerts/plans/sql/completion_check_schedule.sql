WITH dates AS (
  SELECT DISTINCT min(CAST(calendar_date AS DATE)) AS local_date
  FROM workday_calendar WHERE workday IN ('1', '2') GROUP BY workday, substr(calendar_date, 1, 7)
), runs AS (
  SELECT DISTINCT root_task_id, local_date, query_id, completed_time
  FROM task_runs JOIN dates ON CAST(timezone('America/Los_Angeles', completed_time) AS DATE) = local_date
  WHERE database_name = 'CORE_PRD_REPORTING' AND schema_name = 'FULFILLMENT' AND state = 'SUCCEEDED'
    AND query_id IS NOT NULL AND root_task_id IS NOT NULL
), arrived AS (
  SELECT root_task_id, local_date, list_sort(list(coalesce((SELECT min(delivered_at) FROM late_deliveries d
    WHERE d.query_id = r.query_id AND NOT repeated), completed_time))) AS arrivals
  FROM runs r GROUP BY root_task_id, local_date
), days AS (
  SELECT *, timezone('America/Los_Angeles', CAST(local_date AS TIMESTAMP)) AS midnight,
    timezone('America/Los_Angeles', CAST(local_date + 1 AS TIMESTAMP)) AS next_midnight
  FROM arrived WHERE len(arrivals) >= 8
), cases AS (
  SELECT * FROM days WHERE greatest(arrivals[8], midnight) < least(coalesce(arrivals[9], next_midnight), next_midnight)
), intervals AS (
  SELECT unnest([5, 15, 30, 60, 120, 240]) AS interval_minutes
), checked AS (
  SELECT i.interval_minutes, c.arrivals, (SELECT min(t) FROM (
      SELECT unnest(generate_series(c.midnight, c.next_midnight - INTERVAL 1 MICROSECOND, i.interval_minutes * INTERVAL 1 MINUTE)) AS t)
    WHERE len(list_filter(c.arrivals, lambda x: x <= t)) = 8) AS first_check
  FROM intervals i CROSS JOIN cases c
)
SELECT CAST(i.interval_minutes AS BIGINT) AS interval_minutes, count(first_check) AS sent, count(arrivals) - count(first_check) AS missed,
  count(*) FILTER (WHERE first_check IS NOT NULL AND len(arrivals) > 8) AS early,
  avg(date_diff('microsecond', arrivals[8], first_check) / 60000000.0) AS avg_delay_minutes
FROM intervals i LEFT JOIN checked c USING (interval_minutes) GROUP BY i.interval_minutes
