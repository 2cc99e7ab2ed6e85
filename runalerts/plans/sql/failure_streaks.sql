-- DuckDB statement of what failure_streaks returns over the tables of one data folder.
WITH finished AS (SELECT DISTINCT * FROM task_runs WHERE completed_time IS NOT NULL),
last_ok AS (SELECT name, max(completed_time) AS last_success FROM finished WHERE state = 'SUCCEEDED' GROUP BY name),
failed AS (
    SELECT f.name, f.completed_time, l.last_success,
           l.last_success IS NULL OR f.completed_time > l.last_success AS after
    FROM finished f LEFT JOIN last_ok l ON l.name = f.name
    WHERE f.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
)
SELECT name, CAST(count(*) FILTER (WHERE after) AS BIGINT) AS current_streak,
       min(completed_time) FILTER (WHERE after) AS streak_started,
       max(completed_time) AS last_failure, max(last_success) AS last_success
FROM failed GROUP BY name HAVING count(*) FILTER (WHERE after) > 0
