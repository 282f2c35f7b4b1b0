"""Time helpers: hour-of-day buckets, look-back cutoffs and the epoch sentinel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for "no activity at all" when the latest of several event times is taken.
EPOCH = dt.datetime(1970, 1, 1)


def to_timestamp_ntz(value: dt.datetime | dt.date | str | Column | None) -> Column:
    """A zone-less timestamp literal; ``None`` means the current local time."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def lookback_start(as_of: Column, days: int) -> Column:
    """``as_of`` minus ``days`` periods of 24 hours."""
    return as_of - F.make_dt_interval(F.lit(days))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp as BIGINT; NULL for a NULL time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c).cast("bigint")
