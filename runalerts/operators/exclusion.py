"""Anti joins against the ledgers: what was already notified is not notified again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.functions.time import local_date
from runalerts.session import fits_broadcast, frozen, maybe_broadcast


def _ledger_hits(candidates: DataFrame, ledger_ids: DataFrame, row_limit: int | None) -> DataFrame:
    """Ledger ids that can match a candidate.

    When the candidates are few (checked), their distinct ids are broadcast into a
    semi join, so the ledger, which grows with all history, is only scanned on its id
    column and never shuffled. Otherwise the whole id column takes part in the join.
    """
    if row_limit is not None and fits_broadcast(candidates, row_limit):
        wanted = candidates.select("query_id").where(F.col("query_id").isNotNull()).distinct()
        return ledger_ids.join(F.broadcast(wanted), "query_id", "left_semi")
    return ledger_ids


def exclude_notified_runs(
    candidates: DataFrame, ledger: DataFrame, drop_null_keys: bool = True, row_limit: int | None = None
) -> DataFrame:
    """Candidates whose ``query_id`` is not yet in the ledger.

    ``drop_null_keys=True`` (what the jobs use) ignores NULL ids on both sides: a
    candidate needs an id, and NULL ledger ids block nothing.

    ``drop_null_keys=False`` gives exact three-valued ``NOT IN``: with an empty ledger
    every candidate passes, NULL ids included; otherwise a NULL candidate id fails, and
    one NULL id in the ledger makes every candidate fail. The ledger's row and NULL
    counts are read with one aggregate, and the plan is chosen from them.
    """
    ledger_ids = ledger.select("query_id").where(F.col("query_id").isNotNull())
    if not drop_null_keys:
        counts = ledger.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("query_id").isNull()).alias("nulls"),
        ).first()
        if counts["rows"] == 0:
            return candidates
        if counts["nulls"] > 0:
            return candidates.where(F.lit(False))
    keyed = candidates.where(F.col("query_id").isNotNull())
    if row_limit is not None:
        # Counted, matched and returned: three uses of rows that come from a scan of the history.
        keyed = frozen(keyed)
    hits = _ledger_hits(keyed, ledger_ids, row_limit)
    return keyed.join(hits, "query_id", "left_anti")


def exclude_notified_dates(candidates: DataFrame, ledger: DataFrame, tz: str, row_limit: int) -> DataFrame:
    """Candidates (with ``local_date``) on days the success ledger already notified.

    A ledger row silences its local date for its graph root; a row without a root
    (written before roots were recorded) silences the date for every root. Two equi
    anti joins express the OR without a non-equi join. What is joined is at most one row per graph
    and notified day; up to ``row_limit`` of them are broadcast, so a graph with a large share of all
    runs is not shuffled to one task.
    """
    notified = ledger.select(
        F.col("root_task_id"), local_date(F.col("completed_time"), tz).alias("local_date")
    ).where(F.col("local_date").isNotNull())
    by_root = notified.where(F.col("root_task_id").isNotNull()).distinct()
    any_root = notified.where(F.col("root_task_id").isNull()).select("local_date").distinct()
    return candidates.join(maybe_broadcast(by_root, row_limit), ["root_task_id", "local_date"], "left_anti").join(
        maybe_broadcast(any_root, row_limit), ["local_date"], "left_anti"
    )
