"""Declared schemas of every table the jobs read or write.

Inputs are read under these schemas instead of inferred ones, so a changed file layout
fails loudly rather than shifting columns. Ledger column order is the append order.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
BIG = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


TASK_HISTORY = _struct(
    ("query_id", S),
    ("name", S),
    ("root_task_id", S),
    ("database_name", S),
    ("schema_name", S),
    ("state", S),
    ("query_text", S),
    ("error_code", S),
    ("error_message", S),
    ("completed_time", TS),
    ("scheduled_time", TS),
)
HISTORY_COLUMNS = TASK_HISTORY.fieldNames()

# Partition column of a history written by completion date (UTC calendar date).
HISTORY_PARTITION = "completed_date"

# The nine columns the failure job reads.
FAILURE_HISTORY_COLUMNS = [
    "query_id", "name", "database_name", "schema_name", "state",
    "query_text", "error_code", "error_message", "completed_time",
]
# The columns the completion job reads.
GRAPH_HISTORY_COLUMNS = [
    "query_id", "name", "root_task_id", "database_name", "schema_name",
    "state", "completed_time", "scheduled_time",
]

MAPPING_RAW = _struct(("c1", S), ("c2", S), ("c3", S))

WORKDAY_CALENDAR_RAW = _struct(("calendar_date", S), ("workday", S))

FAILURE_LEDGER = _struct(
    ("id", BIG),
    ("query_id", S),
    ("database_name", S),
    ("schema_name", S),
    ("task_name", S),
    ("sp_name", S),
    ("error_code", S),
    ("error_message", S),
    ("completed_time", TS),
    ("team", S),
    ("load_time", TS),
)
FAILURE_LEDGER_COLUMNS = FAILURE_LEDGER.fieldNames()

# Longest text, in code points, that each ledger column is declared for; error_message has no limit.
FAILURE_LEDGER_LENGTHS = {
    "query_id": 50, "database_name": 200, "schema_name": 200, "task_name": 200,
    "sp_name": 200, "error_code": 10, "team": 200,
}

SUCCESS_LEDGER = _struct(
    ("id", BIG),
    ("day", S),
    ("completed_time", TS),
    ("count_task", BIG),
    ("load_time", TS),
    ("root_task_id", S),
)
SUCCESS_LEDGER_COLUMNS = SUCCESS_LEDGER.fieldNames()

ROUTES = T.StructType([
    T.StructField("team", S, True),
    T.StructField("emails", T.ArrayType(S, True), True),
])

POLL_TIMES = _struct(("poll_time", TS))

LATE_DELIVERIES = _struct(("query_id", S), ("delivered_at", TS), ("repeated", T.BooleanType()))

OUTBOX_MESSAGES = _struct(("file_name", S), ("body", S), ("written_at", TS))

FAILURE_MESSAGE = T.StructType([
    T.StructField("emails", T.ArrayType(S, True), True),
    *[T.StructField(name, S, True) for name in (
        "errorCode", "errorMessage", "messageId", "messageType", "dbName",
        "schemaName", "taskName", "spName", "timestamp",
    )],
])
FAILURE_MESSAGE_KEYS = FAILURE_MESSAGE.fieldNames()

SUCCESS_MESSAGE = T.StructType([
    T.StructField("emails", T.ArrayType(S, True), True),
    *[T.StructField(name, S, True) for name in ("successMessage", "messageType", "taskName", "timestamp")],
])
SUCCESS_MESSAGE_KEYS = SUCCESS_MESSAGE.fieldNames()
