"""Storage layout for event tables: partitioned by the calendar date of the event.

Look-back analyses filter on an event time; when a table is stored partitioned by
``event_date`` (the date of that time), the same cutoff also becomes a partition filter, so a
30-day look-back lists and reads 30 days of folders instead of the table's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_DATE = "event_date"

# The event-time column of each event table.
EVENT_TIME = {"likes": "created_at", "comments": "created_at", "photos": "created_dat",
              "follows": "created_at", "user_interactions": "created_at"}


def write_event_table(df: DataFrame, path: str, time_column: str, mode: str = "errorifexists"
                      ) -> None:
    """Write an event table partitioned by the date of ``time_column``.

    Rows are clustered by date before writing, so each task writes few files per partition; a busy
    day is split over several tasks. Rows with a NULL time go to the default (NULL) partition.
    """
    dated = df.withColumn(EVENT_DATE, F.to_date(time_column))
    dated.hint("rebalance", EVENT_DATE).write.mode(mode).partitionBy(EVENT_DATE).parquet(path)


def mark_event_date(df: DataFrame) -> DataFrame:
    """Declare that the ``event_date`` column, if there is one, is the date of the event time."""
    if EVENT_DATE not in df.columns:
        return df
    return df.withMetadata(EVENT_DATE, {EVENT_DATE: True})


def _has_event_date(df: DataFrame) -> bool:
    return EVENT_DATE in df.columns and EVENT_DATE in df.schema[EVENT_DATE].metadata


def at_or_after(df: DataFrame, time_column: str, cutoff: Column) -> Column:
    """``time_column >= cutoff``, plus the matching partition filter when ``df`` declares one."""
    cond = F.col(time_column) >= cutoff
    if _has_event_date(df):
        cond = cond & (F.col(EVENT_DATE) >= F.to_date(cutoff))
    return cond


def at_or_before(df: DataFrame, time_column: str, end: Column) -> Column:
    """``time_column <= end``, plus the matching partition filter when ``df`` declares one."""
    cond = F.col(time_column) <= end
    if _has_event_date(df):
        cond = cond & (F.col(EVENT_DATE) <= F.to_date(end))
    return cond
