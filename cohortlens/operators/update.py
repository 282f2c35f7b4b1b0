"""Rule-based rewrites of one column, returning the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_update(df: DataFrame, column: str, predicate: Column, value: Column) -> DataFrame:
    """``UPDATE df SET column = value WHERE predicate`` as a pure transformation.

    A NULL predicate leaves the row unchanged, every row is kept once, and the column keeps its
    position and type.
    """
    dtype = df.schema[column].dataType
    new = F.when(F.coalesce(predicate, F.lit(False)), value.cast(dtype)).otherwise(F.col(column))
    return df.withColumn(column, new)


def capped_increment(current: Column, bonus: int, cap: int) -> Column:
    """``current + bonus``, or ``cap`` when that exceeds it; NULL stays NULL."""
    raised = current + F.lit(bonus)
    return F.when(raised > F.lit(cap), F.lit(cap)).otherwise(raised)


def recode(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Replace one exact value of a text column; every other value and NULL stay."""
    return conditional_update(df, column, F.col(column) == F.lit(old), F.lit(new))
