-- DuckDB statement of what ledger_duplicate_sends returns over the tables of one data folder.
SELECT query_id, CAST(count(*) AS BIGINT) AS ledger_rows, CAST(count(DISTINCT team) AS BIGINT) AS teams,
       CAST(count(DISTINCT load_time) AS BIGINT) AS loads, min(load_time) AS first_load, max(load_time) AS last_load
FROM failure_ledger WHERE query_id IS NOT NULL GROUP BY query_id HAVING count(*) > 1
