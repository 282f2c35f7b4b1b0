"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (``a, b``); the smallest id names a component.

    Every node in turn ties its neighbours to the smallest of them: first the larger neighbours,
    then the smaller ones and itself. Repeated, this turns each component into a star around its
    smallest node, in a number of rounds that grows with the logarithm of its longest path. Nodes
    with very many neighbours are reduced to a minimum before the shuffle.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end ``a`` has one link only, to a ``b`` that is no larger end itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("larger")).unionByName(links.select(F.col("b").alias("id"), F.lit(0).alias("larger")))
    return ends.groupBy("id").agg(F.sum("larger").alias("up"), F.min("larger").alias("least")).where("up > 1 or (up = 1 and least = 0)").isEmpty()
