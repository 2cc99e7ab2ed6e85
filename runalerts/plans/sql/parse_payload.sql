-- DuckDB statement of what parse_payload returns over the tables of one data folder.
SELECT file_name, CASE WHEN contains(file_name, '/') AND split_part(file_name, '/', 1) IN ('failure', 'success') THEN split_part(file_name, '/', 1) END AS kind, (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') AS valid,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN from_json(json_extract(CASE WHEN json_valid(body) THEN body END, '$.emails'), '["VARCHAR"]') END AS emails,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.messageType') END AS messageType,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.messageId') END AS messageId,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.taskName') END AS taskName,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.errorCode') END AS errorCode,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.errorMessage') END AS errorMessage,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.dbName') END AS dbName,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.schemaName') END AS schemaName,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.spName') END AS spName,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.successMessage') END AS successMessage,
       CASE WHEN (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT') THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.timestamp') END AS timestamp
FROM outbox_messages
