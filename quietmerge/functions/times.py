"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Used as a statement's default batch time."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the system time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("interval second").cast("bigint")


def window_start(timestamp: Column, hours: int) -> Column:
    """Floor ``timestamp`` to the start of its ``hours``-long tumbling window, aligned to midnight."""
    if hours < 1 or 24 % hours:
        raise ValueError(f"a day cannot be cut into windows of {hours} hours")
    hour = F.hour(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=hour - hour % hours)
