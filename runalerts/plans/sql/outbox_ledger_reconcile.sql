-- DuckDB statement of what outbox_ledger_reconcile returns over the tables of one data folder.
WITH l AS (
    SELECT task_name, CAST(timezone('America/Los_Angeles', load_time) AS DATE) AS send_date, count(*) AS n FROM failure_ledger GROUP BY 1, 2
),
m AS (
    SELECT json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.taskName') AS task_name,
           TRY_CAST(substr(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.timestamp'), 1, 10) AS DATE) AS send_date, count(*) AS n
    FROM outbox_messages
    WHERE starts_with(file_name, 'failure/') AND (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')
      AND json_type(CASE WHEN json_valid(body) THEN body END, '$.taskName') = 'VARCHAR' AND json_type(CASE WHEN json_valid(body) THEN body END, '$.timestamp') = 'VARCHAR'
    GROUP BY 1, 2
)
SELECT coalesce(l.task_name, m.task_name) AS task_name, coalesce(l.send_date, m.send_date) AS send_date,
       CAST(coalesce(l.n, 0) AS BIGINT) AS ledger_rows, CAST(coalesce(m.n, 0) AS BIGINT) AS messages
FROM l FULL OUTER JOIN m ON l.task_name = m.task_name AND l.send_date = m.send_date
WHERE coalesce(l.n, 0) <> coalesce(m.n, 0)
