"""The best documents for each query, ranked by the words that they share.

A document's score for a query is the inner product of two vectors over words: the query's has the
rarity of each of its words, the document's has the impact of each word, which grows with its
occurrences and falls with the document's length. All arithmetic is in integers, so ranks do not
depend on the order of additions.

Each task orders the document vectors that it reads by length and takes them in buckets, longest
first. A bucket is skipped for a query when even its longest vector could not reach the query's
current best scores (an inner product is at most the product of both lengths). Inside a bucket the
coordinates of the query's rarest words are added up exactly, and what the other words can add is
bounded by the lengths of the remaining vectors. Only documents that may still get in are scored
exactly. Tasks then hand over their best documents, not their vectors.

Queries are taken in blocks of at most ``BLOCK_CHARS`` characters, so there may be any number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrays import hashed_words, pieces
from cohortlens.llm.decontamination import IN_WORD
from cohortlens.llm.tables import stored

TOP = 50
BLOCK_CHARS = 4_000_000
BUCKET = 2_048
# The rarest words of a query that are added up exactly hold this share of its squared length.
FOCUS_SHARE = 0.8
MERGE_PARTS = 64
LAST_ID = np.iinfo(np.int64).max


@dataclass
class Query:
    """Terms of a query by falling weight, how many of them are in focus, and lengths of both parts."""

    terms: np.ndarray
    weights: np.ndarray
    focus: int
    length: float
    rest: float


def make_query(terms: np.ndarray, weights: np.ndarray) -> Query:
    order = np.argsort(-weights, kind="stable")
    terms, weights = terms[order], weights[order]
    squares = np.cumsum(weights.astype(float) ** 2)
    total = squares[-1] if len(squares) else 0.0
    focus = min(len(terms), int(np.searchsorted(squares, FOCUS_SHARE * total)) + 1)
    rest = max(0.0, total - squares[focus - 1]) if focus else 0.0
    return Query(terms, weights, focus, math.sqrt(total), math.sqrt(rest))


class Bucket:
    """Document vectors, by row and by term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        self.ids, self.terms, self.impacts = ids, terms, impacts
        self.ends = np.cumsum(sizes)
        self.sizes = sizes
        row = np.repeat(np.arange(len(ids)), sizes)
        self.squares = np.bincount(row, impacts.astype(float) ** 2, minlength=len(ids))
        self.length = math.sqrt(self.squares.max(initial=0))
        order = np.argsort(terms, kind="stable")
        self.by_term, self.rows, self.values = terms[order], row[order], impacts[order]

    def candidates(self, query: Query, least: int) -> np.ndarray:
        """Rows whose score may be ``least`` or more."""
        if query.length * self.length * (1 + 1e-9) < least:
            return np.zeros(0, np.int64)
        sums, squares = np.zeros(len(self.ids)), self.squares.copy()
        focus = query.terms[: query.focus]
        lo, hi = np.searchsorted(self.by_term, focus), np.searchsorted(self.by_term, focus, "right")
        for a, b, weight in zip(lo.tolist(), hi.tolist(), query.weights.tolist()):
            rows, values = self.rows[a:b], self.values[a:b].astype(float)
            sums[rows] += weight * values
            squares[rows] -= values**2
        # Lengths are rounded, so leave the bound some room.
        bound = sums + query.rest * np.sqrt(np.maximum(squares, 0) + 1e-6 * self.squares)
        return np.flatnonzero(bound * (1 + 1e-9) >= least)

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows`` for a query given as the weight of every term."""
        n = self.sizes[rows]
        place = np.arange(n.sum()) + np.repeat(self.ends[rows] - np.cumsum(n), n)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[place]] * self.impacts[place])])
        return sums[np.cumsum(n)] - sums[np.cumsum(n) - n]


def buckets(ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> Iterator[Bucket]:
    """The vectors in buckets of similar length, longest first."""
    ends = np.cumsum(sizes)
    squares = np.bincount(np.repeat(np.arange(len(ids)), sizes), impacts.astype(float) ** 2, minlength=len(ids))
    order = np.argsort(-squares, kind="stable")
    for at in range(0, len(order), BUCKET):
        rows = order[at : at + BUCKET]
        n = sizes[rows]
        place = np.arange(n.sum()) + np.repeat(ends[rows] - np.cumsum(n), n)
        yield Bucket(ids[rows], n, terms[place], impacts[place])


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores for each item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Of equal scores
    the smaller ``doc_id``, an integer, comes first, and rows without id come last; documents that
    share no word with an item are left out. Null and wordless texts on either side have no matches.
    Repeated documents each take a rank, repeated rows of ``items`` count once, and other columns are
    not read.
    """
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // BLOCK_CHARS + 1
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    blocks = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k) for k in range(n_blocks)]
    return reduce(DataFrame.unionByName, [_rank_block(docs, block.toArrow(), top) for block in blocks])


def _rank_block(docs: DataFrame, items: pa.Table, top: int) -> DataFrame:
    spark = docs.sparkSession
    hashes, before = hashed_words(items["text"], IN_WORD, lower=True)
    vocabulary = np.unique(hashes)
    vectors = stored(_vectors(docs, vocabulary), "vectors")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(vocabulary), np.int64)
    holders[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    queries = []
    for lo, hi in zip(before[:-1], before[1:]):
        terms = np.searchsorted(vocabulary, np.unique(hashes[lo:hi]))
        queries.append(make_query(terms[weights[terms] > 0], weights[terms[weights[terms] > 0]]))
    shared = spark.sparkContext.broadcast((queries, len(vocabulary)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, size = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        dense = np.zeros(size, np.int64)
        for batch in batches:
            terms, counts, n = batch.column("terms"), batch.column("counts").flatten().to_numpy(), batch.column("n").to_numpy()
            sizes = np.diff(terms.offsets.to_numpy()).astype(np.int64)
            shortness = np.repeat(20 * (50 + (50 * n * n_docs) // max(1, n_terms)), sizes)
            impacts = (1_000_000_000 * counts.astype(np.int64)) // (1000 * counts.astype(np.int64) + shortness)
            ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            for bucket in buckets(ids, sizes, terms.flatten().to_numpy(), impacts):
                for k, query in enumerate(queries):
                    scores, own = best[k]
                    rows = bucket.candidates(query, max(1, scores[-1] if len(scores) == top else 1))
                    if not len(rows):
                        continue
                    dense[query.terms] = query.weights
                    scores, own = np.append(scores, bucket.scores(rows, dense)), np.append(own, bucket.ids[rows])
                    dense[query.terms] = 0
                    order = np.lexsort((own, -scores))[:top]
                    order = order[scores[order] > 0]
                    best[k] = scores[order], own[order]
        number = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in best])
        scores, own = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*best) if best else ((), ())))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(own, mask=own == LAST_ID), pa.array(scores)], ["query", "doc_id", "score"])

    found = vectors.where("size(terms) > 0").mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Parts of a query's documents first, so that no task gets the finds of all others.
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    named = spark.createDataFrame(items.select(["item_id"]).append_column("query", pa.array(range(len(items)), pa.int64())))
    return found.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of words, and its counts of the words in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                hashes, before = hashed_words(piece.column("text"), IN_WORD, lower=True)
                text = np.repeat(np.arange(piece.num_rows), np.diff(before))
                at = np.minimum(np.searchsorted(known.value, hashes), max(0, len(known.value) - 1))
                found = known.value[at] == hashes if len(known.value) else np.zeros(len(hashes), bool)
                both, counts = np.unique(text[found] * len(known.value) + at[found], return_counts=True)
                owner, term = np.divmod(both, max(1, len(known.value)))
                ends = pa.array(np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"), pa.array(np.diff(before).astype(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return docs.mapInArrow(scan, "doc_id bigint, n bigint, terms array<int>, counts array<int>")
