"""Period-over-period comparisons on grouped time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lagged_period_means(
    means: DataFrame,
    series: Sequence[str],
    period_order: Sequence[str],
    value: str,
    lags: Sequence[tuple[int, str]],
) -> DataFrame:
    """Add ``value`` from ``k`` observed periods earlier within each series, for each ``(k, name)``.

    Runs on already aggregated periods, so each series partition holds one row per period.
    """
    w = Window.partitionBy(*series).orderBy(*period_order)
    return means.withColumns({name: F.lag(value, k).over(w) for k, name in lags})


def falling_run(
    means: DataFrame,
    series: Sequence[str],
    period_order: Sequence[str],
    value: str,
    periods: int,
    period_index: Column | None = None,
) -> DataFrame:
    """Rows ending a run of ``periods`` strictly decreasing, non-null values within a series.

    Runs step over unobserved periods unless ``period_index`` (an integer that grows by one per
    calendar period) is given, in which case the ``periods`` values must be consecutive.
    """
    if periods < 1:
        raise ValueError("periods must be at least 1")
    w = Window.partitionBy(*series).orderBy(*period_order)
    cond = F.col(value).isNotNull()
    previous = F.col(value)
    for k in range(1, periods):
        earlier = F.lag(value, k).over(w)
        cond = cond & (previous < earlier)
        previous = earlier
    if period_index is not None and periods > 1:
        cond = cond & (period_index - F.lag(period_index, periods - 1).over(w) == periods - 1)
    flagged = means.withColumn("_ends_run", F.coalesce(cond, F.lit(False)))
    return flagged.where(F.col("_ends_run")).drop("_ends_run")
