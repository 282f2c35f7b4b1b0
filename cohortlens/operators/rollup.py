"""Grouping several child tables by one key without multiplying their rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def stack_by_key(key: str, parts: Iterable[DataFrame]) -> DataFrame:
    """Union differently shaped inputs that share a ``key`` column, null-filling the others.

    Grouping the stacked rows once by ``key`` computes the measures of every input in a single
    shuffle; partial aggregation runs before it, so a hot key is pre-combined on each partition
    instead of landing whole on one task.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
