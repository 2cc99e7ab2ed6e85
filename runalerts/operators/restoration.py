"""Rebuilding the failure ledger from the messages that were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runalerts.functions import messages as msg
from runalerts.functions.text import message_text, procedure_name, strip_quotes
from runalerts.functions.time import instant_of
from runalerts.operators.messages import ROUTE_BROADCAST_ROWS
from runalerts.operators.pieces import PIECE, in_pieces, pieces_of
from runalerts.operators.selection import completed, filter_state
from runalerts.schemas import FAILURE_MESSAGE_KEYS
from runalerts.session import frozen, maybe_broadcast
from runalerts.settings import Settings

# What a message says about its failure, and the failure's column that it comes from.
DESCRIBED = {
    "dbName": "database_name", "schemaName": "schema_name", "taskName": "task_name",
    "spName": "sp_name", "errorCode": "error_code", "errorMessage": "error_message",
}
FAILURE = [
    "query_id", "database_name", "schema_name", "task_name", "sp_name", "error_code", "error_message", "completed_time",
]


def described_failures(runs: DataFrame, settings: Settings) -> DataFrame:
    """Distinct failures in ledger columns, each with the texts that a message about it holds."""
    failed = completed(filter_state(runs, settings.failure.states)).where(F.col("query_id").isNotNull())
    rows = failed.select(
        "query_id", "database_name", "schema_name", F.col("name").alias("task_name"),
        procedure_name(F.col("query_text")).alias("sp_name"), "error_code",
        strip_quotes(F.col("error_message")).alias("error_message"), "completed_time",
    ).distinct()
    said = {key: message_text(F.col(c)) if key == "errorMessage" else F.col(c) for key, c in DESCRIBED.items()}
    return rows.select("*", *[F.coalesce(text, F.lit("null")).alias(key) for key, text in said.items()])


def sent_groups(outbox: DataFrame, routes: DataFrame, settings: Settings) -> DataFrame:
    """Failure messages that differ only in their id, as one row with their number, team and send time.

    Broken messages, and those to recipients of no team, are left out; resent copies count once.
    """
    parsed = msg.with_object(outbox.where(F.startswith("file_name", F.lit("failure/"))))
    whole = parsed.where(F.forall(F.array(*[msg.has_key(F.col("v"), k) for k in FAILURE_MESSAGE_KEYS]), lambda found: found))
    texts = [k for k in FAILURE_MESSAGE_KEYS if k != "emails"]
    sent = whole.select(
        msg.list_field(F.col("v"), "emails").alias("emails"), *[msg.text_field(F.col("v"), k).alias(k) for k in texts]
    ).distinct()
    alike = sent.groupBy("emails", *[k for k in texts if k != "messageId"]).agg(F.count(F.lit(1)).alias("messages"))
    wall = F.try_to_timestamp(F.concat(F.substring("timestamp", 1, 23), F.lit("Z")))
    return alike.join(maybe_broadcast(routes, ROUTE_BROADCAST_ROWS), "emails").select(
        *DESCRIBED, "team", "messages", instant_of(wall, settings.tz).alias("sent_at")
    ).where(F.col("sent_at").isNotNull())


def restored_rows(outbox: DataFrame, runs: DataFrame, routes: DataFrame, settings: Settings) -> DataFrame:
    """Ledger rows, without ids, of the failures that the sent messages stand for.

    A message names no run. ``n`` messages alike stand for the last ``n`` failures they describe that had
    completed when they were sent. So failures of one description are numbered by completion, each group
    of messages learns the last number before it was sent, and takes that and the ``n - 1`` before it. No
    message meets all failures of its description, however often a task fails in the same way.
    """
    keys = list(DESCRIBED)
    failures = described_failures(runs, settings).select(
        *keys, F.unix_micros("completed_time").alias("at"), F.struct(*FAILURE).alias("failure")
    )
    groups = sent_groups(outbox, routes, settings).select(
        *keys, F.unix_micros("sent_at").alias("at"), F.struct("team", "messages", "sent_at").alias("sent")
    )
    rows = in_pieces(failures.unionByName(groups, allowMissingColumns=True), keys, "at")
    # At one instant failures come first, and of these the smallest run id last, so that it is taken first.
    order = [F.col("at"), F.col("sent").isNotNull(), F.desc("failure.query_id"), F.col("failure")]
    upto = Window.partitionBy(PIECE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = pieces_of(keys).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(PIECE, *keys).agg(F.count("failure").alias("n"))
    pieces = pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    placed = rows.withColumn("place", F.count("failure").over(upto)).join(pieces, [PIECE, *keys])
    placed = frozen(placed.select(*keys, "failure", "sent", (F.col("place") + F.col("before")).alias("place")))

    first = F.greatest(F.col("place") - F.col("sent.messages") + 1, F.lit(1))
    taken = placed.where(F.col("sent").isNotNull() & (F.col("place") > 0)).select(
        *keys, "sent.team", "sent.sent_at", F.explode(F.sequence(first, F.col("place"))).alias("place")
    )
    known = placed.where(F.col("failure").isNotNull()).select(*keys, "place", "failure")
    return taken.join(known, [*keys, "place"]).groupBy("failure", "team").agg(F.min("sent_at").alias("load_time")).select(
        "failure.*", "team", "load_time"
    )
