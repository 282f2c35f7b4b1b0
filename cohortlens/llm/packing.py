"""Packing tokenized documents into training sequences of a fixed length.

Every document becomes its token ids and one end token. A document longer than a sequence is cut
into full sequences; what does not fill one is its first piece. Pieces are then packed by bin
completion: take the longest piece left, search the fillings of the room beside it by branch and
bound, and keep the one that wastes least (at most ``SEARCH_STEPS`` choices are tried). Equal lengths are interchangeable, so the search runs on
counts by length and a filling is used as often as its lengths last.

Each task packs the documents it reads, a bounded block at a time, so token ids are never shuffled
and a lost executor costs only its own tasks. Only the last few sequences of a block stay partly
empty: one or two among thousands.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_TOKENS = 8_000_000
BLOCK_PIECES = 100_000
SEARCH_STEPS = 2_000

# How byte-level vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_file: str) -> Callable[[str], list[int]]:
    """A function from texts to the ids of a byte-level BPE ``tokenizer_file`` (the JSON of ``tokenizers``).

    Such a vocabulary is numbered in merge order, so its ids are also the merge ranks that the
    much faster ``tiktoken`` needs. The few texts that contain an added token, such as an end mark,
    go through ``tokenizers`` itself, which knows the token's own id and how it takes spaces.
    """
    import tiktoken
    from tokenizers import Tokenizer

    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in tokenizer.get_vocab(with_added_tokens=True).items()
        if token not in added
    }
    ordinary = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        if any(token in text for token in added):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return ordinary(text)

    return encode


def fullest_filling(room: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """Lengths that together fill ``room`` best, each used at most as often as it is there.

    ``lengths`` are the distinct lengths in ascending order. The first descent takes the longest
    piece that fits each time, which is the best-fit filling; later branches replace it only if
    they waste less. A branch is cut when nothing more fits or when even its whole room could not
    beat the best filling, and fillings with a longer piece come before those they dominate.
    """
    best: list[int] = []
    best_waste, steps = room, SEARCH_STEPS
    chosen: list[int] = []

    def descend(room: int, most: int) -> None:
        nonlocal best, best_waste, steps
        if room < best_waste:
            best, best_waste = chosen.copy(), room
        for k in range(bisect_right(lengths, min(room, most)) - 1, -1, -1):
            length = lengths[k]
            if best_waste == 0 or steps <= 0:  # nothing wastes less than nothing
                return
            steps -= 1
            if counts[length] > chosen.count(length):
                chosen.append(length)
                descend(room - length, length)
                chosen.pop()
                if room - length < lengths[0]:  # alone in the room: shorter ones are dominated
                    return

    descend(room, room)
    return best


def complete_bins(counts: dict[int, int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Fillings of sequences, and how often each is used, until no piece is left."""
    counts = {length: n for length, n in counts.items() if n}
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1  # the one that the filling is built around
        filling = [longest, *fullest_filling(capacity - longest, lengths, counts)]
        counts[longest] += 1
        times = min(counts[length] // filling.count(length) for length in set(filling))
        for length in set(filling):
            counts[length] -= times * filling.count(length)
            if not counts[length]:
                lengths.remove(length)
        yield filling, times


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each piece its sequence (from 0) and its place in it, and the number of sequences."""
    order = np.argsort(lengths, kind="stable")
    sizes, first, n = np.unique(lengths[order], return_index=True, return_counts=True)
    free = dict(zip(sizes.tolist(), first.tolist()))
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    used = 0
    for filling, times in complete_bins(dict(zip(sizes.tolist(), n.tolist())), capacity):
        at = 0
        for length in filling:
            rows = order[free[length] : free[length] + times]
            free[length] += times
            sequence[rows] = used + np.arange(times)
            offset[rows] = at
            at += length
        used += times
    return sequence, offset, used


def cut(total: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document of ``total`` tokens; only the first may be short."""
    full = (total - 1) // capacity
    return [total - full * capacity, *[capacity] * full]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers. The pieces of a
    ``sequence_id`` lie at their ``offset`` without gaps from 0. A null text counts as empty and
    gives one end token. Repeated rows and null ids are packed like any others, an empty table
    gives no rows, and other columns are not read.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_file)
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) << 40
        ids: list[pa.Array] = []
        tokens: list[np.ndarray] = []
        plan: list[tuple[int, int, int, int]] = []  # document, piece, start, length
        held = held_docs = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            document, piece, start, length = np.array(plan, np.int64).T
            sequence, offset, used = pack_lengths(length, capacity)
            document_ids = pa.concat_arrays(ids)
            for lo in range(0, len(plan), 2000):
                hi = min(lo + 2000, len(plan))
                own = [tokens[d][s : s + n].tobytes() for d, _, s, n in plan[lo:hi]]
                yield pa.RecordBatch.from_arrays(
                    [
                        document_ids.take(pa.array(document[lo:hi])),
                        pa.array(piece[lo:hi].astype(np.int32)),
                        pa.array(start[lo:hi]),
                        pa.array(length[lo:hi]),
                        pa.array(own, pa.binary()),
                        pa.array(sequence[lo:hi] + next_id),
                        pa.array(offset[lo:hi]),
                    ],
                    names,
                )
            next_id += used

        for batch in batches:
            for row, value in enumerate(batch.column(1)):
                own = np.array([*encode(value.as_py() or ""), END_ID], np.dtype("<u4"))
                start = 0
                for piece, length in enumerate(cut(len(own), capacity)):
                    plan.append((held_docs, piece, start, length))
                    start += length
                tokens.append(own)
                ids.append(batch.column(0).slice(row, 1))
                held += len(own)
                held_docs += 1
                if held >= BLOCK_TOKENS or len(plan) >= BLOCK_PIECES:
                    yield from flush()
                    ids, tokens, plan, held, held_docs = [], [], [], 0, 0
        if plan:
            yield from flush()

    return docs.select(doc_id, text).mapInArrow(
        pack,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary,"
        " sequence_id bigint, offset bigint",
    )
