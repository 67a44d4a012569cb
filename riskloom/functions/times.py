"""Arithmetic on timezone-naive timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would read ``dt`` in the system time zone."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(ts: str | Column) -> Column:
    return F.to_date(ts).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return F.timestamp_add("HOUR", F.hour(ts), day_start(ts))


def week_start(ts: str | Column) -> Column:
    """Return the Monday on or before ``ts``, as a date."""
    return F.date_sub(F.to_date(ts), F.weekday(ts))


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def epoch_micros(ts: str | Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    ts = (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")
    # Casting an interval truncates to whole seconds, so multiply by 1,000,000 first.
    micros_of_day = ((ts - day_start(ts)) * 1_000_000).cast("long")
    return (
        F.unix_date(F.to_date(ts)).cast("long") * to_micros(timedelta(days=1))
        + micros_of_day
    )


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(EPOCH))


def seconds_between(start: str, end: str) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)").cast("double")
