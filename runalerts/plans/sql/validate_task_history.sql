-- DuckDB statement of what validate_task_history returns over the tables of one data folder.
SELECT query_id, name, state, completed_time, reason FROM (
    SELECT *, CASE
        WHEN state IS NULL OR state NOT IN ('SUCCEEDED', 'FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED', 'EXECUTING', 'SCHEDULED') THEN 'unknown_state'
        WHEN query_id IS NULL THEN 'null_query_id'
        WHEN completed_time IS NULL AND state NOT IN ('EXECUTING', 'SCHEDULED') THEN 'null_completed_time'
    END AS reason FROM task_runs
) WHERE reason IS NOT NULL
