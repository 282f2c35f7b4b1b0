"""A filter over 64-bit keys, small enough to send to every task.

It answers "may this key be in the set?" and never misses one that is. It has ``BITS_PER_KEY`` bits for
each key, but ``MOST_BITS`` at most. With more keys than that allows it lets more others through, which
costs later steps some rows but changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """The filter over a ``bigint`` column, put together by Spark in cells of 64 bits.

    ``keys`` is read twice; store it first.
    """
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_KEY * keys.count()).bit_length()))
    bit = F.col(column).bitwiseAND(F.lit(bits - 1))
    cells = (
        keys.select(F.shiftright(bit, 6).cast("int").alias("cell"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    )
    table = np.zeros(bits >> 6, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit key whether the set may have it."""
    bit = keys & np.uint64(64 * len(table) - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
