"""Joining rows with what is known about their keys, however often a key occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_KEYS = 100_000


def join_counted(rows: DataFrame, keyed: DataFrame, keys: list[str], n: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row per key and in ``n`` its number of rows.

    Keys that hold more than a ``COMMON_KEYS``-th of all rows cannot be more than ``COMMON_KEYS``, so
    these are sent to every task and their rows stay where they are. Only rows with rarer keys are
    shuffled, and no key brings many of them to one task. Both inputs are read twice; store them first.
    """
    total = keyed.agg(F.sum(n)).first()[0] or 0
    common = F.col(n) > total // COMMON_KEYS + 1
    found = rows.join(F.broadcast(keyed.where(common)), keys, "left")
    rest = found.where(F.col(n).isNull()).select(*rows.columns)
    return found.where(F.col(n).isNotNull()).unionByName(rest.join(keyed.where(~common), keys))
