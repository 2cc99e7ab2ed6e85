-- DuckDB statement of what send_failure_messages returns over the tables of one data folder.
SELECT r.emails, l.error_code AS errorCode, l.error_message AS errorMessage, l.query_id AS messageId,
       'TASK FAILED' AS messageType, l.database_name AS dbName, l.schema_name AS schemaName, l.task_name AS taskName,
       l.sp_name AS spName, strftime(timezone('America/Los_Angeles', l.load_time), '%Y-%m-%d %H:%M:%S.%g') AS timestamp
FROM failure_ledger l LEFT JOIN notification_routes r ON r.team = l.team
