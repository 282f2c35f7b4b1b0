"""Choosing anchors in texts, so that equal strings have their anchors at equal places.

Every string of ``length`` bytes has an anchor: the one of its substrings of ``core`` bytes with the
smallest hash, the first of them if several are equal. Which one that is depends on the string alone.
Neighbouring strings mostly share their anchor, so a text is a sequence of *runs* of strings with the
same anchor, about ``2 / (length - core)`` per byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortlens.llm.arrays import PrefixHashes


class Runs(NamedTuple):
    """Runs of strings with one anchor: hash of the anchor, first string's start, number of strings."""

    core: np.ndarray
    start: np.ndarray
    count: np.ndarray


def find_runs(hashes: PrefixHashes, offsets: np.ndarray, length: int, core: int, among: np.ndarray | None = None) -> Runs:
    """The runs of all texts whose bytes ``hashes`` covers; ``offsets`` says where each begins.

    ``among`` may name the places where strings of interest start; others are left out. The same
    works for words or other items in place of bytes.
    """
    n = len(hashes.prefix) - 1
    width = length - core + 1
    at = np.arange(max(0, n - core + 1))
    if n < length:
        none = np.zeros(0, np.int64)
        return Runs(none.astype(np.uint64), none, none)
    cores = hashes.of(at, at + core)
    # The place goes into the low bits: it breaks ties and tells where the smallest was.
    bits = np.uint64(int(n).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (cores & ~low) | at.astype(np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchor = (least & low).astype(np.int64)
    start = np.arange(len(anchor))
    inside = np.zeros(n + 1, bool)
    sizes = np.diff(offsets)
    for text in np.flatnonzero(sizes >= length):
        inside[offsets[text] : offsets[text + 1] - length + 1] = True
    if among is not None:
        inside[: len(among)] &= among
    start = start[inside[: len(start)]]
    anchor = anchor[start]
    first = np.ones(len(start), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(first)
    return Runs(cores[anchor[begin]], start[begin], np.diff(np.append(begin, len(start))))
