-- DuckDB statement of what mapping_fanout returns over the tables of one data folder.
WITH mapping AS (
    SELECT c1, c2 AS db_schema, upper(trim(c1, ' ')) AS task_name,
           CASE WHEN c3 = 'Freight-Operations' THEN c3 ELSE 'Demand-Planning' END AS team
    FROM task_mapping_raw
)
SELECT task_name, CAST(count(*) AS BIGINT) AS mapping_rows, list_sort(list_distinct(list(team))) AS teams
FROM mapping WHERE task_name IS NOT NULL GROUP BY task_name HAVING count(*) > 1
