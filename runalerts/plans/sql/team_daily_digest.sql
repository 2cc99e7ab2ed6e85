-- DuckDB statement of what team_daily_digest returns over the tables of one data folder.
SELECT team, CAST(timezone('America/Los_Angeles', load_time) AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(DISTINCT task_name) AS BIGINT) AS distinct_tasks, list_sort(list_distinct(list(task_name))) AS tasks
FROM failure_ledger GROUP BY 1, 2
