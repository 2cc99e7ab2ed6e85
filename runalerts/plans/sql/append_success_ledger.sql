-- DuckDB statement of what append_success_ledger returns over the tables of one data folder.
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
notified AS (
    SELECT root_task_id, CAST(timezone('America/Los_Angeles', completed_time) AS DATE) AS d FROM success_ledger
),
cand AS (
    SELECT s.* FROM succ s
    WHERE s.completed_time BETWEEN TIMESTAMPTZ '2024-12-02 08:00:00+00' AND TIMESTAMPTZ '2024-12-03 07:00:00+00'
      AND NOT EXISTS (SELECT 1 FROM notified n WHERE n.d = s.local_date AND (n.root_task_id = s.root_task_id OR n.root_task_id IS NULL))
),
g AS (SELECT root_task_id, max(completed_time) AS completed_time, count(*) AS count_task FROM cand GROUP BY root_task_id),
notices AS (
    SELECT CAST((SELECT coalesce(max(id), 0) FROM success_ledger)
                + row_number() OVER (ORDER BY g.root_task_id, l.day) AS BIGINT) AS id,
           l.day, g.completed_time, CAST(g.count_task AS BIGINT) AS count_task,
           TIMESTAMPTZ '2024-12-03 07:00:00+00' AS load_time, g.root_task_id
    FROM g JOIN labels l ON l.calendar_date = DATE '2024-12-02'
    WHERE g.count_task = 8
)
SELECT * FROM success_ledger
UNION ALL
SELECT * FROM notices
