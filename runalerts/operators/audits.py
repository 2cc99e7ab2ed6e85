"""Audits of the mapping, the ledgers and the outbox that explain silent drops or repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runalerts.functions import messages as msg
from runalerts.functions.text import loose_key, task_key
from runalerts.functions.time import local_date
from runalerts.operators.mapping import team_mapping
from runalerts.session import maybe_broadcast
from runalerts.settings import FailureRules


def unmapped_failures(failures: DataFrame, mapping: DataFrame, row_limit: int) -> DataFrame:
    """Per failing run name that no mapping row covers: count, first and last failure."""
    names = mapping.select(F.col("task_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    missing = failures.join(maybe_broadcast(names, row_limit), "name", "left_anti")
    return missing.groupBy("name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("completed_time").alias("first_failure"),
        F.max("completed_time").alias("last_failure"),
    )


def near_miss_mappings(runs: DataFrame, mapping_raw: DataFrame) -> DataFrame:
    """Mapping rows that match no run name exactly but would, ignoring case and edge white space.

    Run names are reduced to their distinct values first (a partial aggregate), so the
    joins work on one row per task, however many runs a task has.
    """
    run_names = runs.select("name").where(F.col("name").isNotNull()).distinct()
    keyed = mapping_raw.where(F.col("c1").isNotNull()).select("c1", task_key(F.col("c1")).alias("task_name"))
    unmatched = keyed.join(run_names, keyed["task_name"] == run_names["name"], "left_anti")
    loose_names = run_names.select(F.col("name").alias("run_name"), loose_key(F.col("name")).alias("_loose"))
    return (
        unmatched.withColumn("_loose", loose_key(F.col("c1")))
        .join(loose_names, "_loose")
        .select("c1", "task_name", "run_name")
    )


def mapping_fanout(mapping_raw: DataFrame, rules: FailureRules) -> DataFrame:
    """Task names the mapping lists more than once, with their distinct teams."""
    return (
        team_mapping(mapping_raw, rules)
        .where(F.col("task_name").isNotNull())
        .groupBy("task_name")
        .agg(F.count(F.lit(1)).alias("mapping_rows"), F.array_sort(F.collect_set("team")).alias("teams"))
        .where(F.col("mapping_rows") > 1)
    )


def ledger_null_key_audit(ledger: DataFrame) -> DataFrame:
    """Failure-ledger rows without a run id."""
    return ledger.where(F.col("query_id").isNull())


def ledger_duplicate_sends(ledger: DataFrame) -> DataFrame:
    """Run ids reported more than once, with their teams and load instants."""
    return (
        ledger.where(F.col("query_id").isNotNull())
        .groupBy("query_id")
        .agg(
            F.count(F.lit(1)).alias("ledger_rows"),
            F.count_distinct("team").alias("teams"),
            F.count_distinct("load_time").alias("loads"),
            F.min("load_time").alias("first_load"),
            F.max("load_time").alias("last_load"),
        )
        .where(F.col("ledger_rows") > 1)
    )


def outbox_ledger_reconcile(outbox: DataFrame, ledger: DataFrame, tz: str) -> DataFrame:
    """(task_name, send_date) where sent failure messages and ledger rows differ in number."""
    ledger_side = ledger.groupBy(
        F.col("task_name"), local_date(F.col("load_time"), tz).alias("send_date")
    ).agg(F.count(F.lit(1)).alias("ledger_rows"))
    parsed = msg.with_object(outbox.where(F.startswith(F.col("file_name"), F.lit("failure/")))).select("v")
    texts = parsed.where(msg.is_text(F.col("v"), "taskName") & msg.is_text(F.col("v"), "timestamp"))
    message_side = texts.groupBy(
        msg.text_field(F.col("v"), "taskName").alias("task_name"),
        F.try_to_date(F.substring(msg.text_field(F.col("v"), "timestamp"), 1, 10), "yyyy-MM-dd").alias(
            "send_date"
        ),
    ).agg(F.count(F.lit(1)).alias("messages"))
    both = ledger_side.join(message_side, ["task_name", "send_date"], "full_outer")
    return both.select(
        "task_name",
        "send_date",
        F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        F.coalesce("messages", F.lit(0)).alias("messages"),
    ).where(F.col("ledger_rows") != F.col("messages"))


def too_long_columns(lengths: dict[str, int]) -> Column:
    """The names of the row's columns whose text has more code points than declared."""
    names = F.array(*[F.when(F.char_length(c) > limit, F.lit(c)) for c, limit in lengths.items()])
    return F.array_compact(names)


def length_report(rows: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Per column with a declared length: its longest text and how many rows exceed the length, also without any rows."""
    measures = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(limit).cast("long").alias("max_length"),
            F.max(F.char_length(c)).cast("long").alias("longest"),
            F.count_if(F.char_length(c) > limit).alias("too_long"),
        )
        for c, limit in lengths.items()
    ]
    return rows.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))
