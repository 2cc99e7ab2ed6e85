"""Command line for the notification jobs, for a scheduler to call.

    python -m runalerts failure-alerts --tables DIR --mapping PATH --ledger PATH --outbox DIR [--as-of ISO]
    python -m runalerts success-notices --tables DIR --ledger PATH --outbox DIR [--as-of ISO]
    python -m runalerts stream-failures --history DIR --tables DIR --mapping PATH --ledger PATH --outbox DIR --checkpoint DIR

``--tables`` is the folder holding the history, calendar and routes as Parquet; the
ledgers and outboxes are separate paths because the jobs append to them; settings can name them too. Without
``--as-of`` a batch job runs at the current time. ``--settings`` names a JSON file with the
deployment's databases, schemas, teams and other rules, ``--work-dir`` a shared checkpoint folder. The status text is printed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from runalerts.plans import jobs
from runalerts.session import build_session
from runalerts.settings import DEFAULT_SETTINGS, UTC, load_settings
from runalerts.sinks.writers import ensure_ledger
from runalerts import schemas
from runalerts.sources.readers import Tables
from runalerts.streaming import streams


def _instant(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runalerts", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("failure-alerts", "success-notices", "stream-failures"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--ledger", help="default: the place that the settings name")
        p.add_argument("--outbox", help="default: the place that the settings name")
        p.add_argument("--as-of")
        p.add_argument("--settings", help="JSON file with what differs from the sample deployment")
        p.add_argument("--work-dir", help="shared folder for checkpoints; needed on a cluster unless spark.checkpoint.dir is set")
        if name != "success-notices":
            p.add_argument("--mapping", required=True)
        if name == "stream-failures":
            p.add_argument("--history", required=True)
            p.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    tables = Tables(spark, args.tables)
    if args.work_dir:
        spark.sparkContext.setCheckpointDir(args.work_dir)
    settings = load_settings(args.settings) if args.settings else DEFAULT_SETTINGS
    kind = "success" if args.command == "success-notices" else "failure"
    args.ledger = args.ledger or getattr(settings.places, f"{kind}_ledger")
    args.outbox = args.outbox or getattr(settings.places, f"{kind}_outbox")
    if not args.ledger or not args.outbox:
        parser.error("name a ledger and an outbox, here or in the settings")
    if args.command == "failure-alerts":
        ensure_ledger(spark, args.ledger, schemas.FAILURE_LEDGER)
        result = jobs.run_failure_alerts(
            spark, tables.task_runs(), args.mapping, args.ledger, args.outbox, tables.routes(),
            as_of=_instant(args.as_of) or dt.datetime.now(UTC), settings=settings,
        )
        print(result.status)
    elif args.command == "success-notices":
        ensure_ledger(spark, args.ledger, schemas.SUCCESS_LEDGER)
        result = jobs.run_success_notices(
            spark, tables.task_runs(), tables.calendar_raw(), args.ledger, args.outbox, tables.routes(),
            as_of=_instant(args.as_of) or dt.datetime.now(UTC), settings=settings,
        )
        # A few texts, however many graphs there are.
        for row in result.statuses.where("status IS NOT NULL").groupBy("status").count().orderBy("status").collect():
            print(f"{row.status}: {row['count']} graphs")
        print(f"notices sent: {result.rows.count()}")
    else:
        ensure_ledger(spark, args.ledger, schemas.FAILURE_LEDGER)
        query = streams.stream_failure_alerts(
            spark, args.history, args.mapping, args.ledger, args.outbox, tables.routes(), args.checkpoint,
            since=_instant(args.as_of), settings=settings, available_now=False,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
