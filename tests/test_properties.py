"""Properties of the jobs: replaying polls equals the backfill, partitioning does not matter,
messages match ledger rows, and a stream reports the same runs however its files are batched."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from runalerts import schemas
from runalerts.operators.failures import mapped_failures, pending_failures
from runalerts.operators.mapping import team_mapping
from runalerts.operators.polling import assign_polls
from runalerts.plans.jobs import run_failure_alerts
from runalerts.sources.readers import scan_failure_ledger
from runalerts.streaming.streams import stream_failure_alerts
from tests.builders import TEST_SETTINGS, history, mapping, routes, run, ts

TZ = "America/Los_Angeles"
MAPPING_ROWS = [("TSK_A", "LOGISTICS"), ("TSK_B", None), ("TSK_B", "LOGISTICS")]


def _random_failures(n=120, seed=5, days=4):
    rng = random.Random(seed)
    start = ts("2024-01-15 00:00:00")
    rows = []
    for i in range(n):
        done = start + dt.timedelta(minutes=rng.randint(0, days * 24 * 60))
        state = rng.choice(["FAILED", "CANCELLED", "SKIPPED", "SUCCEEDED", "FAILED_AND_AUTO_SUSPENDED"])
        rows.append(run(f"q{i:03d}", rng.choice(["TSK_A", "TSK_B", "TSK_X"]), state, done,
                        database=rng.choice(["BUSINESS", "ANALYTICS", "SANDBOX"])))
    return rows


def test_polling_replay_equals_backfill(spark, workdir):
    rows = _random_failures()
    runs = history(spark, rows)
    mapping(spark, MAPPING_ROWS).write.parquet(f"{workdir}/mapping.parquet")
    ledger = f"{workdir}/ledger"
    spark.createDataFrame([], schemas.FAILURE_LEDGER).write.parquet(ledger)
    polls = [ts("2024-01-15 00:00:00") + dt.timedelta(days=d, hours=h) for d in range(6) for h in (0, 7)]
    reported = {}
    for poll in polls:
        result = run_failure_alerts(
            spark, runs, f"{workdir}/mapping.parquet", ledger, f"{workdir}/outbox", routes(spark),
            as_of=poll, settings=TEST_SETTINGS,
        )
        for r in result.rows.collect():
            reported.setdefault((r.query_id, r.team), poll)
    mapped = mapped_failures(runs, team_mapping(mapping(spark, MAPPING_ROWS), TEST_SETTINGS.failure), TEST_SETTINGS)
    poll_df = spark.createDataFrame([(p,) for p in polls], "poll_time timestamp")
    backfill = assign_polls(mapped.where(F.col("completed_time").isNotNull()), poll_df, TZ, 1000).collect()
    expected = {
        (r.query_id, r.team): r.notified_at.replace(tzinfo=dt.timezone.utc)
        for r in backfill if r.notified_at is not None
    }
    assert reported == expected
    assert len(expected) < len(backfill)  # some failures fall in the polling gap


def test_partitioning_does_not_change_pending_rows(spark):
    rows = _random_failures(n=300, seed=9, days=1)
    m = team_mapping(mapping(spark, MAPPING_ROWS), TEST_SETTINGS.failure)
    ledger = spark.createDataFrame([("q001",), ("q010",)], "query_id string")
    as_of = ts("2024-01-16 07:00:00")

    def result(df):
        return sorted(tuple(r) for r in pending_failures(df, m, ledger, as_of, TEST_SETTINGS).collect())

    base = result(history(spark, rows))
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    assert result(history(spark, shuffled).repartition(7)) == base
    assert result(history(spark, rows).coalesce(1)) == base
    assert [r[0] for r in base] == list(range(1, len(base) + 1))


def test_stream_reports_the_same_runs_however_batched(spark, workdir):
    rows = _random_failures(n=150, seed=4, days=3)
    mapping(spark, MAPPING_ROWS).write.parquet(f"{workdir}/mapping.parquet")
    outcomes = []
    for files, per_trigger in [(1, None), (5, 1), (5, 2)]:
        src, ledger = f"{workdir}/src{files}-{per_trigger}", f"{workdir}/ledger{files}-{per_trigger}"
        for i in range(files):
            part = rows[i::files] + rows[: 10 * i]  # later files repeat earlier rows
            history(spark, part).coalesce(1).write.parquet(f"{src}/part{i}")
        spark.createDataFrame([], schemas.FAILURE_LEDGER).write.parquet(ledger)
        stream_failure_alerts(
            spark, f"{src}/*", f"{workdir}/mapping.parquet", ledger, f"{workdir}/outbox", routes(spark),
            f"{src}-checkpoint", settings=TEST_SETTINGS, max_files_per_trigger=per_trigger,
        ).awaitTermination()
        got = scan_failure_ledger(spark, ledger).drop("id", "load_time").distinct().collect()
        outcomes.append(sorted(tuple(r) for r in got))
    assert outcomes[0] == outcomes[1] == outcomes[2] and outcomes[0]


def test_success_stream_with_daily_files_equals_batch_job_at_each_day_end(spark, workdir):
    from zoneinfo import ZoneInfo

    from runalerts.plans.jobs import run_success_notices
    from runalerts.sources.readers import scan_success_ledger
    from runalerts.streaming.streams import stream_success_notices
    from tests.builders import weekday_calendar

    zone = ZoneInfo(TZ)
    rng = random.Random(12)
    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 2, 1)]
    per_day = {}
    for day in days:
        rows = []
        for root in ("ROOT_A", "ROOT_B", "ROOT_C"):
            for i in range(rng.choice([7, 8, 8, 9])):
                local = dt.datetime.combine(day, dt.time(1 + 2 * i, rng.randint(0, 59)), tzinfo=zone)
                rows.append(run(f"{root}-{day}-{i}", f"T{i}", "SUCCEEDED", local.astimezone(dt.timezone.utc), root=root))
        per_day[day] = rows
    cal = weekday_calendar(spark)
    empty = spark.createDataFrame([], schemas.SUCCESS_LEDGER)

    batch_ledger = f"{workdir}/batch-ledger"
    empty.write.parquet(batch_ledger)
    all_rows = [r for day in days for r in per_day[day]]
    for day in days:
        end = dt.datetime.combine(day, dt.time(23, 59, 59), tzinfo=zone).astimezone(dt.timezone.utc)
        run_success_notices(spark, history(spark, all_rows), cal, batch_ledger, f"{workdir}/batch-outbox",
                            routes(spark), as_of=end, settings=TEST_SETTINGS)

    src, stream_ledger = f"{workdir}/history", f"{workdir}/stream-ledger"
    empty.write.parquet(stream_ledger)
    for i, day in enumerate(days):
        history(spark, per_day[day]).coalesce(1).write.parquet(f"{src}/day{i}")
    stream_success_notices(
        spark, f"{src}/*", cal, stream_ledger, f"{workdir}/stream-outbox", routes(spark), f"{workdir}/checkpoint",
        settings=TEST_SETTINGS, max_files_per_trigger=1,
    ).awaitTermination()

    def notices(path):
        return sorted((r.root_task_id, r.day, r.count_task, r.completed_time) for r in scan_success_ledger(spark, path).collect())

    assert notices(stream_ledger) == notices(batch_ledger)
    assert notices(batch_ledger)
