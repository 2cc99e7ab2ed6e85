-- DuckDB statement of what success_status returns over the tables of one data folder.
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
roots AS (SELECT DISTINCT root_task_id FROM task_runs t WHERE t.database_name = 'CORE_PRD_REPORTING' AND t.schema_name = 'FULFILLMENT' AND t.state = 'SUCCEEDED'),
n AS (SELECT root_task_id, count(*) AS n FROM cand GROUP BY root_task_id),
lab AS (SELECT min(day) AS day FROM labels WHERE calendar_date = DATE '2024-12-02')
SELECT r.root_task_id,
       CASE WHEN (SELECT day FROM lab) IS NOT NULL AND coalesce(n.n, 0) <> 8
            THEN 'Already Mail sent for ' || (SELECT day FROM lab) || '2024-12-02 | Or Task in progress with Count: '
                 || CAST(coalesce(n.n, 0) AS VARCHAR) || '/8' END AS status
FROM roots r LEFT JOIN n ON n.root_task_id = r.root_task_id
