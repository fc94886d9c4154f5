"""Date and duration columns.

All helpers return JVM-side expressions, so they stay inside whole-stage code
generation.  Durations are whole seconds (``BIGINT``); the text form is
``<d>d <hh>h <mm>m <ss>s`` with unpadded days, e.g. ``1d 02h 00m 00s``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookback_cutoff(as_of: dt.datetime | dt.date | str, days: int) -> dt.datetime:
    """Midnight of ``as_of``'s date minus ``days`` days (rows must be strictly later)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    midnight = dt.datetime.combine(as_of, dt.time())
    return midnight - dt.timedelta(days=days)


def ts_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (no zone conversion)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", start, end)


def trunc_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero; null when ``count`` is zero or null.

    The division is between integers, so nothing is rounded before it is truncated.
    """
    return F.when(count > 0, F.call_function("div", total.cast("long"), count.cast("long")))


def format_duration(seconds: Column | str) -> Column:
    """Seconds as ``<d>d <hh>h <mm>m <ss>s``, ``-`` prefixed when negative, null for null."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    mag = F.abs(s)
    text = F.format_string(
        "%dd %02dh %02dm %02ds",
        (mag / 86400).cast("long"),
        ((mag % 86400) / 3600).cast("long"),
        ((mag % 3600) / 60).cast("long"),
        mag % 60,
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(s < 0, F.lit("-")).otherwise(F.lit("")), text))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month as a ``DATE``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")
