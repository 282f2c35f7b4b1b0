"""Removing passages of words that already occurred earlier in a corpus.

A word goes if it lies in a window of ``window`` consecutive words that starts anywhere earlier too.
Repeated windows are found level by level. Windows that repeat consist of shorter ones that do, so the
first level looks for short repeated phrases, and only windows around these are extended to phrases of
twice the length, until the phrases are as long as the windows or no candidates are left.

One phrase stands for all windows around it: each window chooses the phrase inside it that has the
smallest hash (see :mod:`cohortlens.llm.anchors`), so equal windows choose equal phrases. Neighbouring
windows with one phrase form a run. Per level, a run is settled in one of three ways:

* Its phrase is nowhere else: its windows are unique.
* The same run occurs earlier: all its windows are repeats.
* It is the first of its kind, and the phrase occurs in no other surroundings: its windows are first.

What is left, the first run of each kind whose phrase also occurs in other surroundings, goes on to
the next level. A passage that half of the corpus shares therefore goes on once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.anchors import find_runs
from cohortlens.llm.arrays import SPACES, PrefixHashes, hashed_words, pieces, word_table
from cohortlens.llm.counted_joins import join_counted
from cohortlens.llm.tables import stored

WINDOW = 20
FIRST_PHRASE = 5
IN_WORD = word_table(SPACES)
SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_repeated_words(
    docs: DataFrame, window: int = WINDOW, first_phrase: int = FIRST_PHRASE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_words, spans, kept, kept_sha256`` for every row of ``docs``.

    ``spans`` lists the removed runs of words as (start, end), counted from 0, and ``kept`` is the
    remaining words joined by one space, or null where nothing is removed. Earlier means a smaller
    ``doc_id``, or an earlier start in the same document. Rows without id come last, and rows with one
    id follow each other in any order, so of repeated rows one stays whole. Null, empty and wordless
    texts have no words, an empty table gives no rows, and other columns are not read.
    """
    rows = stored(
        _texts(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))),
        "texts",
    )
    texts = rows.where(F.col("n_words") >= window).select("row", "id", "packed")
    candidates, repeats, length = texts.withColumn("wanted", F.lit(None).cast("array<struct<start:int,count:int>>")), [], first_phrase
    while True:
        length = min(length, window)
        runs = stored(_runs(candidates, window, length), "runs")
        phrases = stored(
            runs.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("alike")).where("n > 1"),
            "phrases",
        )
        shared = stored(join_counted(runs, phrases, ["phrase"]).drop("n"), "shared-runs")
        place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "start")
        firsts = stored(
            shared.groupBy("phrase", "content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")), "first-runs"
        )
        placed = stored(
            join_counted(shared, firsts, ["phrase", "content"])
            .select("row", "start", "count", "alike", (F.struct("row", "start") == F.struct("first.row", "first.start")).alias("is_first")),
            "placed-runs",
        )
        repeats.append(placed.where("not is_first").select("row", "start", "count"))
        left = placed.where("is_first and not alike").groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("wanted"))
        if length == window or left.isEmpty():
            break
        candidates, length = texts.join(left, "row"), 2 * length
    found = reduce(DataFrame.unionByName, repeats).groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("found"))
    return _removed(rows.join(found, "row", "left"), window)


def _texts(docs: DataFrame) -> DataFrame:
    """Each row's number of words, the hash of its words joined by spaces, and the compressed text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for piece in pieces(batch):
                texts = [(t.as_py() or "").encode() for t in piece.column("text")]
                words = [t.split() for t in texts]
                digests = [hashlib.sha256(b" ".join(w)).hexdigest() for w in words]
                columns = [pa.array(list(map(len, words)), pa.int64()), pa.array(digests, pa.string()), pa.array(map(pack, texts), pa.binary())]
                yield pa.RecordBatch.from_arrays([piece.column("row"), piece.column("id"), *columns], ["row", "id", "n_words", "sha256", "packed"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"row bigint, id {kind}, n_words bigint, sha256 string, packed binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Batches of a bounded size with the compressed texts of ``batch`` unpacked."""
    unpack = zstandard.ZstdDecompressor().decompress
    at, held, texts = 0, 0, []
    for packed in batch.column("packed"):
        texts.append(unpack(packed.as_py()))
        held += len(texts[-1])
        if held >= 2 << 20 or at + len(texts) == batch.num_rows:
            yield batch.slice(at, len(texts)).append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))
            at, held, texts = at + len(texts), 0, []


def _runs(texts: DataFrame, window: int, length: int) -> DataFrame:
    """Runs of windows with one phrase of ``length`` words; only of windows ``wanted``, if that is given."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _unpacked(batch):
                words, before = hashed_words(piece.column("text"), IN_WORD)
                among = None
                wanted = piece.column("wanted")
                if wanted.null_count < len(wanted):
                    text = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
                    start = before[text] + wanted.flatten().field("start").to_numpy()
                    edge = np.bincount(start, minlength=len(words) + 1) - np.bincount(
                        start + wanted.flatten().field("count").to_numpy(), minlength=len(words) + 1
                    )
                    among = np.cumsum(edge) > 0
                hashes = PrefixHashes(words)
                runs = find_runs(hashes, before, window, length, among)
                content = hashes.of(runs.start, runs.start + runs.count - 1 + window)
                text = np.searchsorted(before, runs.start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("row").take(pa.array(text)), piece.column("id").take(pa.array(text)),
                        pa.array(runs.core.view(np.int64)), pa.array(content.view(np.int64)),
                        pa.array((runs.start - before[text]).astype(np.int32)), pa.array(runs.count.astype(np.int32)),
                    ],
                    ["row", "id", "phrase", "content", "start", "count"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"row bigint, id {kind}, phrase bigint, content bigint, start int, count int")


def _removed(rows: DataFrame, window: int) -> DataFrame:
    """Marks the words of the windows ``found`` in each text and takes them out."""

    def remove(text: bytes, found: list[dict]) -> tuple[list[dict], bytes]:
        words = text.split()
        edge = np.zeros(len(words) + 1, np.int64)
        for run in found:
            edge[run["start"]] += 1
            edge[run["start"] + run["count"] - 1 + window] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        cuts = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        kept = [w for a, b in zip([0, *cuts[1::2]], [*cuts[::2], len(words)]) for w in words[a:b]]
        return [{"start": a, "end": b} for a, b in zip(cuts[::2], cuts[1::2])], b" ".join(kept)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            results = []
            for digest, packed, found in zip(batch.column("sha256"), batch.column("packed"), batch.column("found")):
                if not found.is_valid:
                    results.append(([], None, digest.as_py()))
                    continue
                spans, kept = remove(unpack(packed.as_py()), found.as_py())
                results.append((spans, kept, hashlib.sha256(kept).hexdigest()))
            spans, kept, digests = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(spans, SPAN), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "spans", "kept", "kept_sha256"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, kept string, kept_sha256 string"
    )
