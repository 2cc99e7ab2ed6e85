-- DuckDB statement of what load_task_mapping returns over the tables of one data folder.
-- An empty CSV field reads back as NULL.
WITH mapping AS (
    SELECT c1, nullif(c2, '') AS db_schema, upper(trim(nullif(c1, ''), ' ')) AS task_name,
           CASE WHEN c3 = 'Freight-Operations' THEN c3 ELSE 'Demand-Planning' END AS team
    FROM task_mapping_raw
)
SELECT task_name, db_schema, team FROM mapping
