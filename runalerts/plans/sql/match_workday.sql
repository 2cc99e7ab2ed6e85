-- DuckDB statement of what match_workday returns over the tables of one data folder.
WITH labels AS (
    SELECT CAST(year(CAST(calendar_date AS DATE)) AS INTEGER) AS year,
           CAST(month(CAST(calendar_date AS DATE)) AS INTEGER) AS month,
           'WD' || workday AS day, min(CAST(calendar_date AS DATE)) AS calendar_date
    FROM workday_calendar WHERE workday IN ('1', '2')
    GROUP BY 1, 2, 3
),
succ AS (
    SELECT t.*, CAST(timezone('America/Los_Angeles', t.completed_time) AS DATE) AS local_date
    FROM task_runs t WHERE t.database_name = 'CORE_PRD_REPORTING' AND t.schema_name = 'FULFILLMENT' AND t.state = 'SUCCEEDED' AND t.completed_time IS NOT NULL
),
counts AS (SELECT root_task_id, local_date, count(*) AS n FROM succ GROUP BY 1, 2)
SELECT c.root_task_id, c.local_date, l.day, CAST(c.n AS BIGINT) AS success_count
FROM counts c JOIN labels l ON l.calendar_date = c.local_date
