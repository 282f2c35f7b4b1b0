"""Exact percentiles per group, computed from a value histogram instead of sorted groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Per group of ``keys``: known values and the nearest-rank percentile for each percent.

    The ``p``-th percentile is the smallest value ``v`` such that at least ``p`` percent of the
    group's non-null values are ``<= v`` (SQL ``percentile_disc``). Columns: ``keys``,
    ``known_values`` and ``p<percent>_<value>`` for each percent. Every group appears, with 0 and
    NULL percentiles when all its values are NULL.

    Rows are first counted per (group, value) with map-side partial aggregation, and the running
    counts are taken over that histogram, so a group's cost grows with its number of distinct
    values, not its rows: a department with a third of all visits still sorts at most one row
    per distinct wait. The window and the final grouping share one partitioning by ``keys``.
    Suited to values with a bounded domain (minutes, scores, counts), the common case for such
    reports.
    """
    v = F.col(value)
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    known = F.when(v.isNotNull(), F.col("_rows")).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    running = group.orderBy(v.asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = hist.select(
        *keys,
        value,
        F.sum(known).over(running).alias("_at_or_below"),
        F.sum(known).over(group).alias("_known"),
    )
    picks = [
        F.min(
            F.when(
                v.isNotNull() & (F.col("_at_or_below") * 100 >= F.col("_known") * p), v
            )
        ).alias(f"p{p}_{value}")
        for p in percents
    ]
    return ranked.groupBy(*keys).agg(
        F.max("_known").cast("bigint").alias("known_values"), *picks
    )
