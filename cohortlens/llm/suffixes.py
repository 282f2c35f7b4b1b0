"""Sorting suffixes by comparing hashes.

Two suffixes are compared by their longest common extension. Prefix hashes tell in one step whether
two substrings are equal, so a binary search finds the extension in ``log2(limit)`` steps, and the
byte after it decides. A merge sort on top of that runs all merges of a level at once.
"""

from __future__ import annotations

import numpy as np

from cohortlens.llm.arrays import PrefixHashes


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, ``limit`` at most, are equal from the places ``a`` and ``b`` on."""
    same = np.zeros(len(a), np.int64)
    step = 1 << (limit.bit_length() - 1)
    prefix, inverse = hashes.prefix, hashes.inverse
    while step:
        x, y = a + same, b + same
        fits = same + step <= limit
        to = np.where(fits, step, 0)
        equal = (prefix[x + to] - prefix[x]) * inverse[x] == (prefix[y + to] - prefix[y]) * inverse[y]
        same += np.where(fits & equal, step, 0)
        step >>= 1
    return same


def suffix_order(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, limit: int) -> np.ndarray:
    """``starts`` in the order of their next ``limit`` bytes, all of which must be there."""
    order, n = starts.copy(), len(starts)
    place = np.arange(n)
    width = 1
    while width < n:
        block = place // width
        left = block % 2 == 0
        low = np.minimum((block ^ 1) * width, n)
        end = np.minimum(low + width, n)
        first, own = low.copy(), order[place]
        while (open_ := np.flatnonzero(low < end)).size:
            middle = (low[open_] + end[open_]) // 2
            a, b = order[middle], own[open_]
            same = common_extension(hashes, a, b, limit)
            at = np.minimum(same, limit - 1)
            # Of equal suffixes the left block's come first.
            before = np.where(same == limit, ~left[open_], data[a + at] < data[b + at])
            low[open_[before]] = middle[before] + 1
            end[open_[~before]] = middle[~before]
        merged = np.empty_like(order)
        merged[(block // 2) * 2 * width + place % width + low - first] = own
        order = merged
        width *= 2
    return order


def repeated_classes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` sorted, and for each the number of its class of equal strings of ``limit`` bytes.

    Neighbours whose hashes agree are compared byte by byte, so a collision cannot join them.
    """
    order = suffix_order(data, hashes, starts, limit)
    if not len(order):
        return order, order
    new = common_extension(hashes, order[:-1], order[1:], limit) < limit
    for k in np.flatnonzero(~new):
        new[k] = not np.array_equal(data[order[k] : order[k] + limit], data[order[k + 1] : order[k + 1] + limit])
    return order, np.concatenate([[0], np.cumsum(new)])
