-- DuckDB statement of what scan_graph_history returns over the tables of one data folder.
SELECT query_id, name, root_task_id, database_name, schema_name, state, completed_time, scheduled_time
FROM task_runs
WHERE root_task_id = '00000000-0000-4000-8000-0000000005a1'
   OR root_task_id IN (SELECT root_task_id FROM success_ledger WHERE root_task_id IS NOT NULL)
