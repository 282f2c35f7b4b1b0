"""Aligning the tokens of two tokenizers, so that scores can be carried from one to the other.

Both tokenizers cut the same bytes into tokens. Where both cut at one place, a group of tokens ends:
inside it, tokens of one kind overlap those of the other. The groups are found by pointer jumping.
Every token points to the token of the other kind that overlaps it and reaches farthest to the right;
replacing each pointer by its target's pointer doubles the distance, until all tokens of a group point
to its last one.

Neither tokenizer has a token that reaches across a single space between two words. Each distinct unit
between such spaces is therefore tokenized and aligned once per task, and texts are put together from
their units. Every pair of overlapping tokens is then counted over the corpus: the number of documents
that have it linked tells which translation of a token is the usual one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import pieces
from cohortlens.llm.counted_joins import join_counted
from cohortlens.llm.packing import SPLIT_PATTERN
from cohortlens.llm.tables import stored

# A space between two words: no other space before it, no white space behind it.
BORDER = re.compile(r"(?<! ) (?=\S)")
UNITS_KEPT = 200_000
COMMON_PAIRS = 1 << 20


def cut_at_spaces(text: str) -> list[str]:
    """Units that no token reaches across; each begins with the space that separates it."""
    first, *others = BORDER.split(text)
    return [first] * bool(first) + [" " + u for u in others]


def group_ends(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both kinds, given by their ends in the same bytes, the end of its group."""
    n = len(a_end)
    to_b = np.searchsorted(b_end, a_end)
    to_a = np.searchsorted(a_end, b_end)
    # A token that nothing reaches beyond is the last of its group and points to itself.
    pointer = np.concatenate([np.where(b_end[to_b] > a_end, n + to_b, np.arange(n)), to_a])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return a_end[pointer[:n]], a_end[pointer[n:]]
        pointer = farther


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distinct values of two ascending arrays, in order."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return both[np.diff(both, prepend=-1) != 0]


class Aligner:
    """Aligned units of text, remembered by their text; ``byte_file`` and ``piece_file`` name the tokenizers."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary = Tokenizer.from_file(byte_file)
        added = {t.content for t in vocabulary.get_added_tokens_decoder().values()}  # plain text in documents
        ranks = {bytes(byte_of[c] for c in t): k for t, k in vocabulary.get_vocab().items() if t not in added}
        self.a = Encoding("alignment", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = list(map(len, ranks))
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(k)[1:-1], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
            for k in range(self.b.get_piece_size())
        ]
        self.b_size = np.array(list(map(len, self.b_bytes)))
        # Every id behind each of the marks that can stand before it in a list of groups.
        self.marked = [f"{mark}{k}" for mark in ",|;" for k in range(self.n_ids)]
        self.forget()

    @property
    def n_ids(self) -> int:
        return max(len(self.a_size), len(self.b_size))

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []  # empty: the tokens do not give the unit's bytes
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both kinds, groups, links
        self.links = np.zeros(0, np.int64)

    def learn(self, units: list[str]) -> None:
        """Tokenize and align units that begin with a space."""
        self.number.update(zip(units, range(len(self.number), len(self.number) + len(units))))
        a = list(map(self.a.encode_ordinary, units))
        b = self.b.encode([u[1:] for u in units], num_threads=1)  # adds the space itself
        data = [u.encode() for u in units]
        text_of = lambda ids: b"".join(map(self.b_bytes.__getitem__, ids))
        if text_of(chain.from_iterable(b)) != b"".join(data):
            for k, own in enumerate(b):
                if text_of(own) != data[k]:
                    a[k], b[k], data[k] = [], [], b""
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        a_end, b_end = np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids])
        of_a, of_b = group_ends(a_end, b_end) if len(a_end) else (a_end, b_end)
        links = merged(a_end, b_end)  # two tokens overlap up to where the first of them ends
        ends = np.cumsum(list(map(len, data)))
        per_unit = lambda places: np.diff(np.searchsorted(places, ends, "right"), prepend=0)
        sizes = np.column_stack([per_unit(x) for x in (a_end, b_end, merged(of_a, of_a[:0]), links)])
        self.sizes = np.concatenate([self.sizes, sizes])
        pairs = (a_ids[np.searchsorted(a_end, links)] << 32) | b_ids[np.searchsorted(b_end, links)]
        self.links = np.concatenate([self.links, pairs])
        marks = [np.where(np.diff(of, prepend=-1) != 0, first, 0) for of, first in ((of_a, 2), (of_b, 1))]
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        named = np.concatenate([marks[0] * self.n_ids + a_ids, marks[1] * self.n_ids + b_ids])[order]
        named = list(map(self.marked.__getitem__, named.tolist()))
        last = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        self.groups += ["".join(named[lo:hi]) for lo, hi in zip([0, *last], last)]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text the numbers of tokens, groups and links, and its groups' ids as one string; then the
        distinct links of all texts as (text, pair of ids, how often)."""
        if len(self.number) > UNITS_KEPT:
            self.forget()
        units = [cut_at_spaces(" " + t) if t else [] for t in texts]
        new = set(chain.from_iterable(units)).difference(self.number)
        if new:
            self.learn(sorted(new))
        named, numbers = [], []
        for own in units:
            at = [self.number[u] for u in own]
            groups = [self.groups[k] for k in at]
            whole = "" not in groups
            named.append("".join(groups)[1:] if whole else "")
            numbers.append(at if whole else [])
        text = np.repeat(np.arange(len(texts)), list(map(len, numbers)))
        unit = np.fromiter(chain.from_iterable(numbers), np.int64)
        sizes = np.zeros((len(texts), 4), np.int64)
        np.add.at(sizes, text, self.sizes[unit])
        # Links of equal units of a text are gathered once and multiplied.
        both, times = np.unique(text * len(self.groups) + unit, return_counts=True)
        text, unit = np.divmod(both, max(1, len(self.groups)))
        n = self.sizes[unit, 3]
        begin = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]
        place = np.arange(n.sum()) + np.repeat(begin[unit] - np.cumsum(n) + n, n)
        pair, times, text = self.links[place], np.repeat(times, n), np.repeat(text, n)
        order = np.lexsort((pair, text))
        pair, times, text = pair[order], times[order], text[order]
        first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        return sizes, named, text[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, row, links``.

    Both tokenizers see each text behind one space. ``links`` lists the distinct overlapping pairs of
    ids as ``pair`` (the first tokenizer's id times 2**32 plus the other's) with ``times``. Null and
    empty texts have no tokens, and neither have those that one of the tokenizers does not give back
    byte for byte. Repeated rows each keep their result, and an empty table gives no rows. ``row``
    numbers the rows, so store the result before it is used twice.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for batch in batches:
            for piece in pieces(batch):
                sizes, named, text, pair, times = aligner.align(piece.column("text").to_pylist())
                ends = pa.array(np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32))
                links = pa.StructArray.from_arrays([pa.array(pair), pa.array(times.astype(np.int32))], ["pair", "times"])
                digests = [hashlib.sha256(n.encode()).hexdigest() if n else "" for n in named]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *map(pa.array, np.ascontiguousarray(sizes.T)), pa.array(digests, pa.string()), piece.column("row"), pa.ListArray.from_arrays(ends, links)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "row", "links"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row")).mapInArrow(
        scan,
        f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, row bigint,"
        " links array<struct<pair:bigint,times:int>>",
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n, is_best``: documents that have each pair of ids linked, and whether no pair with the
    same first id is in more of them."""
    counts = stored(aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = counts.groupBy(a_id).agg(F.max("n").alias("most"))  # one row per id of a vocabulary
    return counts.withColumn("a_id", a_id).join(F.broadcast(most), "a_id").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))


def rate_links(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``row, n_best, count_sum``: links of each text whose pair is its first id's most common one, and
    the sum of all links' counts.

    The most common pairs, ``COMMON_PAIRS`` at most, go to every task. Links with rarer ones are few
    for each pair and meet their counts in a join.
    """
    least, held = 0, 0
    for bits, n in pairs.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect():
        held += n
        if held > COMMON_PAIRS:
            least = 1 << bits
            break
    common = pairs.where(F.col("n") >= least).orderBy("pair").toArrow()
    known = aligned.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "is_best")))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            links = batch.column("links")
            text = np.repeat(np.arange(len(links)), np.diff(links.offsets.to_numpy()))
            own, times = (links.flatten().field(f).to_numpy() for f in ("pair", "times"))
            at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
            found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            n_best, count_sum = np.zeros((2, len(links)), np.int64)
            np.add.at(n_best, text[found], (times * best[at] if len(pairs) else times)[found])
            np.add.at(count_sum, text[found], (times * counts[at] if len(pairs) else times)[found])
            ends = np.searchsorted(text[~found], np.arange(len(links) + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(own[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(pa.array(ends), rest)],
                ["row", "n_best", "count_sum", "rest"],
            )

    rated = stored(
        aligned.select("row", "links").mapInArrow(rate, "row bigint, n_best bigint, count_sum bigint, rest array<struct<pair:bigint,times:int>>"),
        "rated-links",
    )
    rest = join_counted(rated.select("row", F.explode("rest").alias("link")).select("row", "link.*"), pairs, ["pair"])
    return (
        rated.select("row", "n_best", "count_sum")
        .unionByName(rest.select("row", F.when(F.col("is_best"), F.col("times")).otherwise(0).cast("bigint").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")))
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
