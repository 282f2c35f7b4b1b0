"""Which members occur together in groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Members of a large group that are paired with all later ones in one step.
PAIR_CHUNK = 16
LARGE_GROUP = 64


def members_together(rows: DataFrame, group: str, member: str) -> DataFrame:
    """``a, b, groups``: for every two members, ``a < b``, of one group or more, the number of such groups.

    Repeated rows count once. A group's members become one sorted array. Small groups are paired where
    they are; large ones are cut into chunks of ``PAIR_CHUNK`` members, which are dealt to all tasks,
    since the pairs of a group grow with the square of its members.
    """
    groups = rows.groupBy(group).agg(F.array_sort(F.collect_set(member)).alias("members"))
    size = F.size("members")

    def paired(members: Column, first: Column, n: Column) -> Column:
        later = lambda a, k: F.transform(
            F.slice(members, first + k + 1, F.size(members)), lambda b: F.struct(a.alias("a"), b.alias("b"))
        )
        return F.inline(F.flatten(F.transform(F.slice(members, first, n), later)))

    small = groups.where(size.between(2, LARGE_GROUP)).select(paired(F.col("members"), F.lit(1), size))
    chunks = groups.where(size > LARGE_GROUP).withColumn("first", F.explode(F.sequence(F.lit(1), size, F.lit(PAIR_CHUNK))))
    large = chunks.repartition(group, "first").select(paired(F.col("members"), F.col("first"), F.lit(PAIR_CHUNK)))
    return small.unionByName(large).groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups"))
