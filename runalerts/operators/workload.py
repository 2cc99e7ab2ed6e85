"""How runs load the compute and the month-start data: concurrency, bottlenecks and check intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runalerts.functions.time import local_midnight
from runalerts.operators.completion import label_dates, success_runs
from runalerts.operators.incidents import first_arrivals
from runalerts.operators.pieces import PIECE, in_pieces, piece, pieces_of
from runalerts.operators.reports import without_copies
from runalerts.operators.selection import completed, filter_scope, with_local_date
from runalerts.settings import SUCCEEDED, Settings

MICROS = 1_000_000
MINUTE = 60 * MICROS
HOUR = 60 * MINUTE
CHECK_INTERVALS = (5, 15, 30, 60, 120, 240)


def _month_start_runs(runs: DataFrame, calendar_raw: DataFrame, settings: Settings) -> DataFrame:
    """Runs whose local_date is a labelled working day, at most two dates a month."""
    dates = label_dates(calendar_raw, settings).select(F.col("calendar_date").alias("local_date")).distinct()
    return runs.join(F.broadcast(dates), "local_date", "left_semi")


def hourly_concurrency(runs: DataFrame) -> DataFrame:
    """Per UTC hour with a run under way: the most runs at one instant, and the minutes that all runs spend in it.

    Every run adds one at its schedule time and takes one away at its completion. These changes are
    summed by instant, then followed within each minute, then within each hour. Only the hours' net
    changes, 24 rows a day, are followed in one window. So neither a busy hour nor a long run is
    expanded: hours in which nothing changes are filled in from the hour before them.
    """
    ran = runs.where((F.col("state") != "SKIPPED") & (F.col("scheduled_time") < F.col("completed_time")))
    ran = without_copies(ran, "scheduled_time", "completed_time")
    begins = F.struct(F.unix_micros("scheduled_time").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.unix_micros("completed_time").alias("at"), F.lit(-1).alias("change"))
    instants = ran.select(F.inline(F.array(begins, ends))).groupBy("at").agg(F.sum("change").alias("change"))

    minute = F.col("at") - F.pmod("at", F.lit(MINUTE))
    followed = instants.withColumn("minute", minute).withColumn(
        "level", F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    )
    hour = F.col("minute") - F.pmod("minute", F.lit(HOUR))
    minutes = followed.groupBy("minute").agg(
        F.sum("change").alias("change"),
        F.max("level").alias("peak"),
        F.min("at").alias("first"),
        F.sum(F.col("change") * (hour + HOUR - F.col("at"))).alias("spent"),
    ).withColumn("hour", hour)
    before = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    hours = minutes.withColumn("peak", F.col("peak") + F.coalesce(F.sum("change").over(before), F.lit(0))).groupBy("hour").agg(
        F.sum("change").alias("change"), F.max("peak").alias("peak"), F.min("first").alias("first"), F.sum("spent").alias("spent")
    )

    in_order = Window.orderBy("hour")
    level = hours.withColumn("after", F.sum("change").over(in_order)).withColumn("next", F.lead("hour").over(in_order))
    start = F.col("after") - F.col("change")
    # The runs carried into the hour are under way in it unless something changes at its first instant.
    peak = F.greatest(F.col("peak") + start, F.when(F.col("first") > F.col("hour"), start))
    changing = level.select("hour", peak.alias("peak"), (F.col("spent") + start * HOUR).alias("spent"))
    steady = level.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + HOUR)).select(
        F.explode(F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR))).alias("hour"),
        F.col("after").alias("peak"),
        (F.col("after") * HOUR).alias("spent"),
    )
    return changing.unionByName(steady).where(F.col("peak") > 0).select(
        F.timestamp_micros("hour").alias("hour_start"),
        F.col("peak").alias("peak_runs"),
        (F.col("spent") / F.lit(float(MINUTE))).alias("run_minutes"),
    )


def graph_bottlenecks(runs: DataFrame, calendar_raw: DataFrame, settings: Settings) -> DataFrame:
    """Per task of a graph: how long the month-start data waited for its runs, and for those that didn't succeed.

    A run's wait lasts from the completion before it in its graph and day, for the day's first run from
    the earliest schedule time. Graphs of a single task are left out.
    """
    scope = filter_scope(runs, settings.completion.databases, settings.completion.schemas)
    graphs = scope.groupBy("root_task_id").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a != b")
    dated = _month_start_runs(with_local_date(completed(scope), settings.tz), calendar_raw, settings)
    dated = without_copies(dated, "root_task_id", "local_date", "name", "state", "completed_time", "scheduled_time").select(
        "root_task_id", "local_date", "name", "state",
        F.unix_micros("completed_time").alias("at"), F.unix_micros("scheduled_time").alias("planned"),
    )
    day = ["root_task_id", "local_date"]
    rows = in_pieces(dated, day, "at").withColumn("last", F.lag("at").over(piece(day, F.struct("at", "name", "state"))))
    pieces = rows.groupBy(PIECE, *day).agg(F.max("at").alias("end"), F.min("planned").alias("planned"))
    pieces = pieces.select(
        PIECE, *day,
        F.lag("end").over(pieces_of(day)).alias("last_piece"),
        F.min("planned").over(Window.partitionBy(*day)).alias("begin"),
    )
    since = F.coalesce("last", "last_piece", "begin", "at")
    waits = rows.drop("planned").join(pieces, [PIECE, *day]).withColumn("wait", F.greatest(F.col("at") - since, F.lit(0)))
    tasks = waits.groupBy("root_task_id", "name").agg(
        F.count_distinct("local_date").alias("run_dates"),
        F.sum("wait").alias("wait"),
        F.sum(F.when(F.col("state") != SUCCEEDED, F.col("wait")).otherwise(0)).alias("lost"),
    )
    total = F.sum("wait").over(Window.partitionBy("root_task_id"))
    return tasks.withColumn("share", F.when(total > 0, F.col("wait") / total).otherwise(0.0)).join(
        graphs, "root_task_id", "left_semi"
    ).select(
        "root_task_id", "name", "run_dates",
        (F.col("wait") / F.lit(float(MINUTE))).alias("wait_minutes"),
        (F.col("lost") / F.lit(float(MINUTE))).alias("lost_minutes"),
        "share",
    )


def completion_check_schedule(
    runs: DataFrame, calendar_raw: DataFrame, late: DataFrame, settings: Settings, intervals: tuple[int, ...] = CHECK_INTERVALS
) -> DataFrame:
    """Per check interval in minutes: the notices that checks from local midnight on would send, miss or send too early.

    A notice is due while exactly the expected number of a day's successes has arrived. That lasts from
    one arrival to the next, so only the arrivals at these two places are kept of each graph and day.
    """
    expected = settings.completion.expected
    found = success_runs(runs, settings).where(F.col("query_id").isNotNull() & F.col("root_task_id").isNotNull())
    found = _month_start_runs(found, calendar_raw, settings)
    found = found.select("root_task_id", "local_date", "query_id", "completed_time").distinct()
    day = ["root_task_id", "local_date"]
    arrived = found.join(first_arrivals(late), "query_id", "left").select(
        *day, F.unix_micros(F.coalesce("arrived_at", "completed_time")).alias("at")
    )
    # With this limit on its rank, Spark keeps only the first arrivals of each task before it shuffles them.
    place = F.row_number().over(Window.partitionBy(*day).orderBy("at"))
    ranked = arrived.withColumn("place", place).where(F.col("place") <= expected + 1)
    counts = ranked.groupBy(*day).agg(
        F.max(F.when(F.col("place") == expected, F.col("at"))).alias("full"),
        F.max(F.when(F.col("place") == expected + 1, F.col("at"))).alias("over"),
    )
    midnight = F.unix_micros(local_midnight(F.col("local_date"), settings.tz))
    next_midnight = F.unix_micros(local_midnight(F.date_add("local_date", 1), settings.tz))
    cases = counts.where(F.col("full").isNotNull()).select(
        "full", "over", midnight.alias("midnight"),
        F.greatest("full", midnight).alias("since"), F.least("over", next_midnight).alias("until"),
    ).where(F.col("since") < F.col("until"))

    length = F.col("interval_minutes") * MINUTE
    check = F.col("midnight") + F.ceil((F.col("since") - F.col("midnight")) / length) * length
    each = cases.withColumn("interval_minutes", F.explode(F.array(*[F.lit(i).cast("long") for i in intervals])))
    each = each.withColumn("check", check).withColumn("sent", F.col("check") < F.col("until"))
    results = each.groupBy("interval_minutes").agg(
        F.count_if("sent").alias("sent"),
        F.count_if(~F.col("sent")).alias("missed"),
        F.count_if(F.col("sent") & F.col("over").isNotNull()).alias("early"),
        F.avg(F.when(F.col("sent"), (F.col("check") - F.col("full")) / F.lit(float(MINUTE)))).alias("avg_delay_minutes"),
    )
    asked = runs.sparkSession.createDataFrame([(i,) for i in intervals], "interval_minutes long")
    return asked.join(results, "interval_minutes", "left").select(
        "interval_minutes", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sent", "missed", "early")], "avg_delay_minutes"
    )
