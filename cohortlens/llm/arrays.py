"""Whole columns of text as numpy arrays: bytes, words and 64-bit hashes.

Arrow hands a batch of texts over as one byte buffer with offsets. The helpers here work on that
buffer directly, so a task hashes every word of a batch in a few array operations instead of a
Python loop. Batches are cut to :data:`PIECE_BYTES` first, which bounds a task's memory whatever the
number of rows Spark puts into a batch; only a single longer text is handled in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
SPACES = b"\t\n\x0b\x0c\r "


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    if not len(sizes):
        return
    block = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins (one more offset at the
    end). A null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and every other byte as it is."""
    return _LOWER[data]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_spans(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text begins.

    ``in_word`` says for each byte value whether it belongs to a word; words never run from one
    text into the next.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.take(in_word, data, out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside[:-1] & (~inside[1:] | first[1:])
    starts = np.flatnonzero(first[:-1])
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """A fixed random 64-bit number for each byte value."""
    return np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes of an array, from which any substring's follows.

    The array holds bytes, or 64-bit hashes of longer items such as words. Arithmetic is modulo 2**64 with an odd multiplier, which has an inverse, so the hash of
    ``data[a:b]`` is ``(prefix[b] - prefix[a]) / multiplier**a``. Tables of powers are kept for arrays of
    up to about ``usual`` items, and made anew for longer ones.
    """

    def __init__(self, data: np.ndarray, usual: int = PIECE_BYTES) -> None:
        powers, self.inverse = _powers(1 << max(usual.bit_length(), int(len(data)).bit_length()))
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        codes = byte_codes()[data] if data.dtype == np.uint8 else data
        np.cumsum(codes * powers[: len(data)], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``starts`` to ``ends``."""
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        table = np.full(n, base, np.uint64)
        table[0] = 1
        out.append(np.cumprod(table, out=table))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hashed_words(texts: pa.Array, in_word: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all texts, and the number of words before each text.

    The bytes are hashed a piece at a time, so the memory that a long text takes beyond its own size
    grows with its words only.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    starts, ends, before = word_spans(data, offsets, in_word)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), PIECE_BYTES)), len(starts)))
    hashes = np.zeros(len(starts), np.uint64)
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        first = starts[lo]
        hashes[lo:hi] = PrefixHashes(data[first : ends[hi - 1]]).of(starts[lo:hi] - first, ends[lo:hi] - first)
    return hashes, before


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive items; the order of the items matters."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(MULTIPLIER) + hashes[k : k + n]
    return mix(total)


def word_table(separators: bytes) -> np.ndarray:
    """For :func:`word_spans`: every byte value but the separators belongs to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table
