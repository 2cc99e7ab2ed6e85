-- DuckDB statement of what stale_open_runs returns over the tables of one data folder.
SELECT o.query_id, o.name, o.root_task_id, o.state, o.scheduled_time,
       (epoch(TIMESTAMPTZ '2024-12-05 07:00:00+00') - floor(epoch(o.scheduled_time))) / 3600.0 AS open_hours
FROM task_runs o
WHERE o.state IN ('EXECUTING', 'SCHEDULED')
  AND o.scheduled_time <= TIMESTAMPTZ '2024-12-05 01:00:00+00'
  AND NOT EXISTS (
      SELECT 1 FROM task_runs f
      WHERE f.query_id = o.query_id AND f.state NOT IN ('EXECUTING', 'SCHEDULED')
  )
