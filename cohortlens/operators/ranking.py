"""Deterministic top-k and ranking with gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``; end ``order`` with a unique key to make ties stable.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one small merge, so
    the input is never fully sorted.
    """
    return df.orderBy(*order).limit(n)


def rank_top(
    df: DataFrame, n: int, score: str, tie_break: Sequence[Column], rank_name: str = "rank_pos"
) -> DataFrame:
    """Top ``n`` by ``score`` descending, with ``RANK()`` over the kept rows.

    A row's rank counts only strictly better rows, and all of those are among the kept rows, so
    ranking after the limit equals ranking everything first; the window then sees at most ``n``
    rows instead of the whole table in one partition.
    """
    order = [F.col(score).desc_nulls_last(), *tie_break]
    kept = top_k(df, n, order)
    rank = F.rank().over(Window.orderBy(F.col(score).desc_nulls_last())).cast("bigint")
    # The window sorts by score alone, so rows tied on score may leave it in any order; sorting
    # the n kept rows again restores the tie-break order.
    return kept.withColumn(rank_name, rank).orderBy(*order)
