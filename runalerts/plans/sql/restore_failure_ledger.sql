WITH failures AS (
  SELECT DISTINCT query_id, database_name, schema_name, name AS task_name,
    nullif(regexp_extract(query_text, '[^.]*$'), '') AS sp_name, error_code,
    replace(error_message, '''', '') AS error_message, completed_time
  FROM task_runs
  WHERE state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED') AND query_id IS NOT NULL AND completed_time IS NOT NULL
), bodies AS (
  SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM outbox_messages WHERE starts_with(file_name, 'failure/')
), messages AS (
  SELECT DISTINCT CAST(j->'emails' AS VARCHAR[]) AS emails, j->>'messageId' AS message_id, j->>'messageType' AS message_type, j->>'timestamp' AS sent_text,
    j->>'dbName' AS db, j->>'schemaName' AS sch, j->>'taskName' AS task, j->>'spName' AS sp, j->>'errorCode' AS code, j->>'errorMessage' AS error
  FROM bodies
  WHERE len(list_intersect(json_keys(j), ['emails', 'errorCode', 'errorMessage', 'messageId', 'messageType', 'dbName', 'schemaName', 'taskName', 'spName', 'timestamp'])) = 10
), alike AS (
  SELECT row_number() OVER () AS grp, emails, sent_text, db, sch, task, sp, code, error, count(*) AS k
  FROM messages GROUP BY emails, message_type, sent_text, db, sch, task, sp, code, error
), fitting AS (
  SELECT f.*, r.team, timezone('America/Los_Angeles', CAST(left(a.sent_text, 23) AS TIMESTAMP)) AS sent_at, a.grp, a.k
  FROM alike a JOIN notification_routes r ON r.emails = a.emails
  JOIN failures f ON f.database_name = a.db AND f.schema_name = a.sch AND f.task_name = a.task AND coalesce(f.sp_name, 'null') = a.sp
    AND coalesce(f.error_code, 'null') = a.code
    AND coalesce(regexp_replace(f.error_message, '[^a-zA-Z, ._]+', '', 'g'), 'null') = a.error
    AND f.completed_time <= timezone('America/Los_Angeles', CAST(left(a.sent_text, 23) AS TIMESTAMP))
), taken AS (
  SELECT * FROM fitting QUALIFY row_number() OVER (PARTITION BY grp, team ORDER BY completed_time DESC, query_id) <= k
)
SELECT query_id, database_name, schema_name, task_name, sp_name, error_code, error_message, completed_time, team, min(sent_at) AS load_time
FROM taken GROUP BY ALL
