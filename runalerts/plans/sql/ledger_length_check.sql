WITH failures AS (
  SELECT t.*, nullif(regexp_extract(t.query_text, '[^.]*$'), '') AS sp_name,
    CASE WHEN m.c3 = 'Freight-Operations' THEN m.c3 ELSE 'Demand-Planning' END AS team
  FROM task_runs t JOIN task_mapping_raw m ON t.name = upper(trim(m.c1, ' '))
  WHERE t.database_name IN ('CORE_PRD_REPORTING', 'CORE_PRD_ANALYTICS') AND t.schema_name IN ('FULFILLMENT', 'DELIVERY')
    AND t.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
), declared AS (
  SELECT * FROM (VALUES ('query_id', 50), ('database_name', 200), ('schema_name', 200), ('task_name', 200),
    ('sp_name', 200), ('error_code', 10), ('team', 200)) AS d(column_name, max_length)
), texts AS (
  SELECT 'query_id' AS column_name, query_id AS value FROM failures UNION ALL SELECT 'database_name', database_name FROM failures
  UNION ALL SELECT 'schema_name', schema_name FROM failures UNION ALL SELECT 'task_name', name FROM failures
  UNION ALL SELECT 'sp_name', sp_name FROM failures UNION ALL SELECT 'error_code', error_code FROM failures
  UNION ALL SELECT 'team', team FROM failures
)
SELECT column_name, CAST(max_length AS BIGINT) AS max_length, max(length(value)) AS longest,
  count(*) FILTER (WHERE length(value) > max_length) AS too_long
FROM declared LEFT JOIN texts USING (column_name) GROUP BY column_name, max_length
