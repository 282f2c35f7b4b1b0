"""Degree counts, reciprocal edges and influence in a directed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortlens.sources.workspace import scratch_table


def degree(
    edges: DataFrame, node: str, other: str, rows_name: str, distinct_name: str | None = None
) -> DataFrame:
    """Per ``node``: edge rows (repeats included) and optionally distinct ``other`` endpoints.

    Spark computes the distinct count by first grouping on (node, other), which spreads a
    heavily followed node over many tasks before its final small merge.
    """
    aggs = [F.count(F.lit(1)).alias(rows_name)]
    if distinct_name:
        aggs.append(F.count_distinct(other).alias(distinct_name))
    return edges.groupBy(F.col(node).alias("user_id")).agg(*aggs)


def reciprocal_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Every edge row paired with every reverse edge row, as ``(src, dst)`` rows.

    Instead of a self-join (two shuffles on swapped keys), each edge is keyed by its unordered
    endpoint pair and both directions are counted in one aggregation. An edge repeated ``r``
    times whose reverse appears ``s`` times yields ``r * s`` rows; a self-loop repeated ``r`` times
    is its own reverse and yields ``r * r``.
    """
    lo = F.least(src, dst)
    hi = F.greatest(src, dst)
    pairs = edges.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.count_if(F.col(src) <= F.col(dst)).alias("up"),
        F.count_if(F.col(src) >= F.col(dst)).alias("down"),
    )
    mutual = pairs.where((F.col("up") > 0) & (F.col("down") > 0))
    directions = F.when(
        F.col("lo") == F.col("hi"),
        F.array(F.struct(F.col("lo").alias(src), F.col("hi").alias(dst))),
    ).otherwise(
        F.array(
            F.struct(F.col("lo").alias(src), F.col("hi").alias(dst)),
            F.struct(F.col("hi").alias(src), F.col("lo").alias(dst)),
        )
    )
    per_direction = mutual.select(
        F.inline(directions), (F.col("up") * F.col("down")).alias("copies")
    )
    return repeat_rows(per_direction, "copies").select(src, dst)


def reciprocity(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Per ``src`` node: distinct other nodes it points to, and how many of them point back.

    Repeated edges count once and self-loops not at all. Edges are grouped by their unordered
    endpoint pair, which tells each direction whether its reverse exists, and the directions
    are then grouped by source; both groupings combine on the map side, so a node with millions
    of edges never meets its neighbours' edges in a join. Columns: ``src`` as ``user_id``,
    ``out_degree``, ``reciprocated``.
    """
    lo = F.least(src, dst)
    hi = F.greatest(src, dst)
    pairs = edges.where(F.col(src) != F.col(dst)).groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.bool_or(F.col(src) < F.col(dst)).alias("up"),
        F.bool_or(F.col(src) > F.col(dst)).alias("down"),
    )
    both = F.col("up") & F.col("down")
    directions = pairs.select(
        F.inline(F.array(
            F.struct(F.col("lo").alias("user_id"), F.col("up").alias("present"),
                     both.alias("mutual")),
            F.struct(F.col("hi").alias("user_id"), F.col("down").alias("present"),
                     both.alias("mutual")),
        ))
    ).where("present")
    return directions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("out_degree"), F.count_if("mutual").alias("reciprocated")
    )


# Rows emitted per generator call when a row is repeated; bounds the memory of one expansion.
REPEAT_CHUNK = 4096


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Emit each row ``copies`` times.

    Ordinary rows are expanded where they are. A row with more than :data:`REPEAT_CHUNK` copies is
    first cut into chunks of that many, which are dealt to all tasks and expanded there.
    """
    n = F.col(copies).cast("bigint")
    once = [c for c in df.columns if c != copies]

    def expanded(rows: DataFrame, size: Column) -> DataFrame:
        return rows.select(*once, F.explode(F.array_repeat(F.lit(True), size.cast("int"))).alias("_copy")).drop("_copy")

    last = F.floor((n - 1) / REPEAT_CHUNK).cast("bigint")
    chunks = df.where(n > REPEAT_CHUNK).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    size = F.least(F.lit(REPEAT_CHUNK).cast("bigint"), n - F.col("_chunk") * REPEAT_CHUNK)
    return expanded(df.where((n > 0) & (n <= REPEAT_CHUNK)), n).unionByName(
        expanded(chunks.repartition(*df.columns, "_chunk"), size)
    )


# Steps of influence that are taken before they are combined.
STEPS = 8


def influence(edges: DataFrame, src: str, dst: str, follow: float = 0.85, tolerance: float = 8e-4) -> DataFrame:
    """``node, influence``: how often a reader who keeps following edges arrives at each node.

    The reader goes on along a random edge of the present node with probability ``follow``, and
    otherwise, or where no edge leaves, to any node. Repeated edges count once and self-loops not at
    all. Values add up to 1, and each is within the share ``tolerance`` of its exact value.

    Up to a common factor, influence is the sum of what arrives after 0, 1, 2... edges if one reader
    starts at each node. That sum converges slowly in networks with very popular nodes. So after every
    ``STEPS`` steps, these are weighted such that as little as possible is missing (``missing``), and
    the next steps start from that. What is still missing bounds the error of every node.

    The edges stay where they are, grouped by their source. Only what arrives is shuffled in each step.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    pairs = scratch_table(ends.where("a != b").distinct(), "links")
    share = pairs.groupBy("a").agg((follow / F.count(F.lit(1))).alias("share"))
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = pairs.repartition(tasks, "a").join(share, "a").persist()
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    one, none = F.lit(1.0), F.lit(0.0)
    state = scratch_table(nodes.select("node", none.alias("found"), one.alias("least"), one.alias("missing")), "influence")
    names = [f"step{k}" for k in range(STEPS + 1)]
    first = True
    while True:
        steps = state.withColumnRenamed("missing", names[0])
        sent = state.select(F.col("node").alias("a"), F.col("missing").alias("step"))
        for name in names[1:]:
            # Seven digits are enough here, and leave less to shuffle and write.
            part = (F.col("step") * F.col("share")).cast("float")
            arrived = links.join(sent, "a").groupBy(F.col("b").alias("node")).agg(F.sum(part).cast("float").alias(name))
            arrived = scratch_table(arrived, "steps")
            steps = steps.join(arrived, "node", "left")
            sent = arrived.select(F.col("node").alias("a"), F.col(name).alias("step"))
        steps = scratch_table(steps.fillna(0.0, names), "influence")
        weights = _step_weights(steps, names)
        if weights is None:
            break
        # A step's weight adds to what is found, and takes from what is missing there and one step later.
        left = np.append(0.0, weights) - np.append(weights, 0.0)
        left[0] += 1
        total = lambda factors: sum((F.col(name) * float(x) for name, x in zip(names, factors)), none)
        # No node's exact value is less than what arrives in any one of the first steps, or their mean.
        least = total([1 / 3] * 3) if first else F.col("least")
        seen = Observation()
        state = scratch_table(
            steps.select("node", (F.col("found") + total(weights)).alias("found"), least.alias("least"), total(left).alias("missing"))
            .observe(
                seen, F.max(F.abs("missing") / F.col("least")).alias("error"), F.sum(F.abs("missing")).alias("missing"),
                F.sum("found").alias("found"),
            ),
            "influence",
        )
        first = False
        # The second part is the error of the sum that values are divided by.
        if seen.get["error"] + seen.get["missing"] / (1 - follow) / seen.get["found"] <= tolerance:
            break
    links.unpersist()
    whole = state.agg(F.sum("found")).first()[0] or 1.0
    return state.select("node", (F.col("found") / whole).alias("influence"))


def _step_weights(steps: DataFrame, names: list[str]) -> np.ndarray | None:
    """Weights of all steps but the last that leave the least missing, by least squares.

    Nodes count by the inverse of their value, so popular ones do not outweigh all others.
    """
    value = F.greatest(F.lit(1.0), sum((F.col(name) for name in names), F.col("found")))
    at = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = steps.agg(*[F.sum(F.col(names[i]) * F.col(names[j]) / value) for i, j in at]).first()
    if sums[0] is None:
        return None
    products = np.zeros((len(names), len(names)))
    for (i, j), x in zip(at, sums):
        products[i, j] = products[j, i] = x
    change = np.eye(len(names))[:-1] - np.eye(len(names))[1:]
    square, side = change @ products @ change.T, change @ products[0]
    size = np.sqrt(np.maximum(np.diag(square), 0))
    size[size == 0] = 1
    return np.linalg.lstsq(square / np.outer(size, size), side / size)[0] / size
