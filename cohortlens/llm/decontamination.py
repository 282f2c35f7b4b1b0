"""Finding benchmark passages in training documents.

The training text is indexed, not the benchmark: each task builds suffix arrays over the words of
the documents it reads, and looks up every passage of the benchmark in them by binary search. That
gives all verbatim matches with their places, however common a passage is. Only suffixes whose first
words begin some benchmark passage are sorted, since no other suffix can match.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A passage is
``WINDOW`` consecutive words of an item, or the whole item if it has fewer.

The benchmark reaches the tasks in blocks of at most ``BLOCK_CHARS`` characters, so it may be of any
size. After every ``BLOCKS_PER_PASS`` blocks the marked documents are written to the checkpoint
folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import PrefixHashes, lower_ascii, pieces, text_bytes, windows, word_spans
from cohortlens.sources.workspace import work_dir

WINDOW = 10
BLOCK_CHARS = 4_000_000
BLOCKS_PER_PASS = 4
LEAD = 3

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,matches:array<struct<start:bigint,length:bigint>>>"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, before = word_spans(data, offsets, IN_WORD)
    return PrefixHashes(data).of(starts, ends), before


@dataclass
class Passages:
    """Benchmark passages that share the number of words by which suffixes are selected."""

    lead: int
    leads: np.ndarray  # sorted hashes of the first ``lead`` words of every passage
    likely: np.ndarray  # a table over the low bits of those hashes
    vocabulary: np.ndarray  # sorted hashes of the words of the passages
    low: np.ndarray  # each passage as the smallest suffix that begins with it ...
    high: np.ndarray  # ... and the largest
    length: np.ndarray
    items: list[list[str]]


def _suffixes(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the order of the words."""
    return np.ascontiguousarray(numbers, np.dtype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def build_passages(rows: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[Passages]:
    """The passages of benchmark items given as (id, text). Items without words have none."""
    hashes, before = word_hashes(pa.array([text for _, text in rows], pa.string()))
    found: dict[tuple, set[str]] = {}
    for (item, _), lo, hi in zip(rows, before[:-1].tolist(), before[1:].tolist()):
        own = tuple(hashes[lo:hi].tolist())
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            found.setdefault(own[at : at + size], set()).update(() if item is None else (item,))
    out = []
    for lead in range(1, LEAD + 1):
        chosen = [p for p in found if min(LEAD, len(p)) == lead]
        if not chosen:
            continue
        vocabulary = np.unique(np.array([w for p in chosen for w in p], np.uint64))
        low = np.zeros((len(chosen), window), np.uint32)
        high = np.full((len(chosen), window), 2**32 - 1, np.uint32)
        first = np.zeros((len(chosen), lead), np.uint64)
        for k, passage in enumerate(chosen):
            words = np.array(passage, np.uint64)
            low[k, : len(words)] = high[k, : len(words)] = np.searchsorted(vocabulary, words) + 1
            first[k] = words[:lead]
        leads = np.unique(windows(first.ravel(), lead)[::lead])
        likely = np.zeros(1 << 22, bool)
        likely[leads & np.uint64(len(likely) - 1)] = True
        length = np.array([len(p) for p in chosen])
        out.append(Passages(lead, leads, likely, vocabulary, _suffixes(low), _suffixes(high), length, [sorted(found[p]) for p in chosen]))
    return out


def _member(sorted_values: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)
    return sorted_values[at] == x, at


def find_matches(
    hashes: np.ndarray, before: np.ndarray, passages: Passages, window: int = WINDOW
) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a passage: its first word's place and the passage's number."""
    begins = windows(hashes, passages.lead)
    at = np.flatnonzero(passages.likely[begins & np.uint64(len(passages.likely) - 1)])
    at = at[_member(passages.leads, begins[at])[0]]
    ends = before[np.searchsorted(before, at, "right")]
    # The suffix array: the numbers of the next words, 0 for other words and past the text's end.
    places = at[:, None] + np.arange(window)
    words = hashes[np.minimum(places, max(0, len(hashes) - 1))] if len(at) else np.zeros((0, window), np.uint64)
    known, number = _member(passages.vocabulary, words)
    suffixes = _suffixes(np.where(known & (places < ends[:, None]), number + 1, 0).astype(np.uint32))
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    lo = np.searchsorted(suffixes, passages.low, "left")
    n = np.searchsorted(suffixes, passages.high, "right") - lo
    passage = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(passage)) - np.repeat(np.cumsum(n) - n, n)
    return at[order[lo[passage] + within]], passage


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    window: int = WINDOW,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Each row of ``docs``: its columns ``keep`` as the struct ``row``, and a struct ``leak``.

    ``leak`` has ``n_words``; ``n_hit``, the words inside benchmark passages; ``items``, the ids of
    the items these come from, sorted as strings; and ``matches``, the longest runs of such words.
    Null, empty or wordless texts have none of these, nor do wordless items. An item without id
    counts for ``n_hit`` only; repeated items count once. Repeated rows of ``docs`` each keep their
    result, and columns of any name pass through inside ``row``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // BLOCK_CHARS + 1
    marked = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    row_type = marked.schema["row"].dataType.simpleString()
    marked = marked.withColumn("leak", F.lit(None).cast(RESULT))
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k)
        passages = spark.sparkContext.broadcast(
            build_passages([tuple(r) for r in block.distinct().collect()], window)
        )
        last = k + 1 == n_blocks
        marked = marked.mapInArrow(
            _marker(passages, window, last),
            f"row {row_type}, leak {RESULT}" + ", text string" * (not last),
        )
        if k % BLOCKS_PER_PASS == BLOCKS_PER_PASS - 1 and not last:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(work_dir(spark))
            marked = marked.checkpoint()
    return marked


def _marker(passages, window: int, last: bool):
    """Marks batches of documents with the passages of one block, on top of earlier blocks.

    Only later blocks need the text again, so the ``last`` one leaves it out.
    """
    names = ["row", "leak", "text"][: 3 - last]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                hashes, before = word_hashes(piece.column("text"))
                hit = np.zeros(len(hashes) + 1, np.int64)
                items: list[set[str]] = [set() for _ in range(piece.num_rows)]
                for group in passages.value:
                    at, passage = find_matches(hashes, before, group, window)
                    np.add.at(hit, at, 1)
                    np.add.at(hit, at + group.length[passage], -1)
                    doc = np.searchsorted(before, at, "right") - 1
                    for d, p in set(zip(doc.tolist(), passage.tolist())):
                        items[d].update(group.items[p])
                covered = np.cumsum(hit)[:-1] > 0
                leaks = []
                for k, old in enumerate(piece.column("leak").to_pylist()):
                    own = covered[before[k] : before[k + 1]]
                    if old:
                        items[k].update(old["items"])
                        own = own.copy()
                        for run in old["matches"]:
                            own[run["start"] : run["start"] + run["length"]] = True
                    runs = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else np.zeros(0, int)
                    leaks.append(
                        {
                            "n_words": len(own),
                            "n_hit": int(own.sum()),
                            "items": sorted(items[k]),
                            "matches": [{"start": int(a), "length": int(b - a)} for a, b in zip(runs[::2], runs[1::2])],
                        }
                    )
                result = pa.array(leaks, piece.schema.field("leak").type)
                columns = [piece.column("row"), result, piece.column("text")]
                yield pa.RecordBatch.from_arrays(columns[: len(names)], names)

    return mark
