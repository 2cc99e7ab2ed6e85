"""Business-zone dates and times, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall_time(instant: Column, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz``, as TIMESTAMP_NTZ."""
    micros = F.unix_micros(F.from_utc_timestamp(instant, tz)).cast("decimal(20,0)")
    since = F.make_dt_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def local_date(instant: Column, tz: str) -> Column:
    """Calendar date of an instant in ``tz``; daylight-saving days last 23 or 25 hours."""
    return F.to_date(local_wall_time(instant, tz))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return local_date(instant, "UTC")


def sent_at_text(instant: Column, tz: str, suffix: str = "") -> Column:
    """Send time text: ``tz`` wall time to the millisecond, then ``suffix``.

    Built from the wall clock's own text; formatting functions would read the wall clock in
    the session zone, where some of its times do not exist.
    """
    text = local_wall_time(instant, tz).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"), F.lit(suffix))


def parse_calendar_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date. A non-NULL text that does not parse fails the job
    (whatever the session's ANSI setting) instead of silently becoming NULL."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("bad calendar date: "), text))).otherwise(parsed)


def day_bounds(as_of: dt.datetime, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """Instants from local midnight of ``as_of``'s local date through ``as_of``.

    Computed once on the driver so the filter is a plain instant range that Parquet
    statistics can prune.
    """
    zone = ZoneInfo(tz)
    local = as_of.astimezone(zone)
    midnight = dt.datetime.combine(local.date(), dt.time(0, 0), tzinfo=zone)
    return midnight.astimezone(dt.timezone.utc), as_of.astimezone(dt.timezone.utc)


def local_day_of(as_of: dt.datetime, tz: str) -> dt.date:
    """Local calendar date of a driver-side instant."""
    return as_of.astimezone(ZoneInfo(tz)).date()


def delay_minutes(later: Column, earlier: Column) -> Column:
    """Minutes from ``earlier`` to ``later``, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def instant_of(wall: Column, tz: str) -> Column:
    """The instant at which clocks in ``tz`` show what ``wall`` shows in UTC; the earlier one if they show it twice."""
    return F.to_utc_timestamp(wall, tz)


def local_midnight(date: Column, tz: str) -> Column:
    """The instant at which a calendar date begins in ``tz``."""
    return instant_of(F.timestamp_micros(F.unix_date(date).cast("long") * 86_400_000_000), tz)
