-- DuckDB statement of what join_team returns over the tables of one data folder.
WITH mapping AS (
    SELECT c1, c2 AS db_schema, upper(trim(c1, ' ')) AS task_name,
           CASE WHEN c3 = 'Freight-Operations' THEN c3 ELSE 'Demand-Planning' END AS team
    FROM task_mapping_raw
)
SELECT t.query_id, t.name, t.root_task_id, t.database_name, t.schema_name, t.state, t.query_text, t.error_code, t.error_message, t.completed_time, t.scheduled_time, m.team FROM task_runs t JOIN mapping m ON t.name = m.task_name
