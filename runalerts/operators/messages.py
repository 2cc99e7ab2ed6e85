"""Message rows: building failure and completion messages, reading stored ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.functions import messages as msg
from runalerts.functions.ids import stable_message_id
from runalerts.functions.text import message_text
from runalerts.functions.time import sent_at_text
from runalerts.schemas import FAILURE_MESSAGE_KEYS, SUCCESS_MESSAGE_KEYS
from runalerts.session import frozen, maybe_broadcast
from runalerts.settings import Settings

ROUTE_BROADCAST_ROWS = 100_000


def route_recipients(rows: DataFrame, routes: DataFrame, team: str = "team") -> DataFrame:
    """``rows`` plus ``emails``: the ordered recipient list of the row's team, else NULL.

    Routes hold one row per team. They are counted, and broadcast when they are as few as
    teams are, so the rows are not shuffled.
    """
    lists = maybe_broadcast(routes.select(F.col("team").alias("_route_team"), F.col("emails")), ROUTE_BROADCAST_ROWS)
    return rows.join(lists, rows[team] == lists["_route_team"], "left").drop("_route_team")


def completion_recipients(rows: DataFrame, routes: DataFrame, settings: Settings) -> DataFrame:
    """``rows`` plus the recipient list of the completion-notice route."""
    with_team = rows.withColumn("_notice_team", F.lit(settings.completion.route_team))
    return route_recipients(with_team, routes, "_notice_team").drop("_notice_team")


def _text_or_null(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit("null"))


def failure_messages(pending: DataFrame, routes: DataFrame, as_of: dt.datetime, settings: Settings) -> DataFrame:
    """(id, ten message keys, payload) per pending failure.

    Text fields that are NULL become the text 'null', as the message writer receives
    them; the error text keeps only letters and a few marks; messageId is stable for a
    (query_id, team) pair so a resend can be recognised.
    """
    rules = settings.failure
    routed = route_recipients(pending, routes)
    sent_at = sent_at_text(F.lit(as_of), settings.tz, rules.place_suffix)
    fields = routed.select(
        "id",
        "emails",
        _text_or_null("error_code").alias("errorCode"),
        F.coalesce(message_text(F.col("error_message")), F.lit("null")).alias("errorMessage"),
        stable_message_id(F.col("query_id"), F.col("team")).alias("messageId"),
        F.lit(rules.message_type).alias("messageType"),
        _text_or_null("database_name").alias("dbName"),
        _text_or_null("schema_name").alias("schemaName"),
        _text_or_null("task_name").alias("taskName"),
        _text_or_null("sp_name").alias("spName"),
        sent_at.alias("timestamp"),
    )
    return fields.withColumn("payload", msg.failure_payload())


def success_messages(notices: DataFrame, routes: DataFrame, as_of: dt.datetime, settings: Settings) -> DataFrame:
    """(root_task_id, day, five message keys, payload) per completion notice."""
    rules = settings.completion
    routed = completion_recipients(notices, routes, settings)
    fields = routed.select(
        "root_task_id",
        "day",
        "emails",
        F.lit(rules.success_message).alias("successMessage"),
        F.concat(F.col("day"), F.lit(rules.type_suffix)).alias("messageType"),
        F.lit(rules.task_name).alias("taskName"),
        sent_at_text(F.lit(as_of), settings.tz).alias("timestamp"),
    )
    return fields.withColumn("payload", msg.success_payload())


PARSED_TEXT_KEYS = [
    "messageType", "messageId", "taskName", "errorCode", "errorMessage",
    "dbName", "schemaName", "spName", "successMessage", "timestamp",
]


def parse_payload(outbox: DataFrame) -> DataFrame:
    """Stored messages as typed fields; ``valid`` marks bodies that are one JSON object."""
    parsed = msg.with_object(outbox).withColumn("kind", msg.message_kind(F.col("file_name")))
    v = F.col("v")
    return parsed.select(
        "file_name",
        "kind",
        v.isNotNull().alias("valid"),
        msg.list_field(v, "emails").alias("emails"),
        *[msg.text_field(v, k).alias(k) for k in PARSED_TEXT_KEYS],
    )


def quarantine_reason(kind: F.Column, value: F.Column) -> F.Column:
    """'malformed_json', 'missing_key' or 'unknown_kind' for a broken message, else NULL."""
    def missing(keys: list[str]) -> F.Column:
        present = [msg.has_key(value, k) for k in keys]
        all_present = present[0]
        for p in present[1:]:
            all_present = all_present & p
        return ~all_present

    return (
        F.when(value.isNull(), F.lit("malformed_json"))
        .when((kind == F.lit("failure")) & missing(FAILURE_MESSAGE_KEYS), F.lit("missing_key"))
        .when((kind == F.lit("success")) & missing(SUCCESS_MESSAGE_KEYS), F.lit("missing_key"))
        .when(kind.isNull(), F.lit("unknown_kind"))
    )


def outbox_quarantine(outbox: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed messages, quarantined (file_name, kind, reason))."""
    parsed = msg.with_object(outbox.withColumn("kind", msg.message_kind(F.col("file_name"))))
    tagged = frozen(parsed.withColumn("reason", quarantine_reason(F.col("kind"), F.col("v"))).drop("v"))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    broken = tagged.where(F.col("reason").isNotNull()).select("file_name", "kind", "reason")
    return clean, broken
