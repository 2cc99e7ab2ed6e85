-- DuckDB statement of what assign_ledger_ids returns over the tables of one data folder.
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
counts AS (SELECT root_task_id, local_date, count(*) AS n, count(DISTINCT name) AS k FROM succ GROUP BY 1, 2),
b AS (
    SELECT c.root_task_id, l.day, l.calendar_date, CAST(c.n AS BIGINT) AS success_count, c.n = 8 AS passed,
           CAST(c.k AS BIGINT) AS distinct_tasks
    FROM counts c JOIN labels l ON l.calendar_date = c.local_date
    WHERE l.calendar_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
)
SELECT root_task_id, day, calendar_date,
       CAST((SELECT coalesce(max(id), 0) FROM success_ledger)
            + row_number() OVER (ORDER BY calendar_date, root_task_id, day) AS BIGINT) AS id
FROM b WHERE passed AND calendar_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
