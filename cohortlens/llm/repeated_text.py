"""Removing passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else. Comparing all
such strings would mean one row per byte of text. Equal strings have equal anchors (see
:mod:`cohortlens.llm.anchors`), so only runs of strings around an anchor that occurs twice matter:

* If all runs around an anchor hold the same text, every string in them is repeated.
* Otherwise the few distinct texts are compared string by string. Each task sorts the suffixes that
  begin them by hash comparisons, which puts equal ones side by side, and one row for each distinct
  string then meets those of other tasks.

All counts are combined before they are shuffled, so a passage that half of the corpus shares is no
harder than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.anchors import Runs, find_runs
from cohortlens.llm.arrays import PrefixHashes, pieces, text_bytes
from cohortlens.llm.shared_keys import key_filter, may_contain
from cohortlens.llm.suffixes import repeated_classes
from cohortlens.llm.tables import stored

LENGTH = 400
CORE_SHARE = 0.875
SORTED_AT_ONCE = 1_024
SCANNED_AT_ONCE = 1 << 20


def find_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, spans, kept, kept_sha256`` for every row of ``docs``.

    ``spans`` lists the removed runs of UTF-8 bytes as (start, end), and ``kept`` is what remains, or
    null where nothing is removed. Null texts are empty, and texts shorter than ``length`` are left as
    they are. Rows with equal texts repeat each other. Ids may be null or repeated.
    """
    core = max(1, int(length * CORE_SHARE))
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    anchors = stored(_anchors(docs, length, core), "anchors")
    rows = stored(_texts(docs, anchors, length, core), "texts")

    texts = rows.where("packed is not null").groupBy("key", "n_bytes").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("runs").alias("runs")
    )
    runs = stored(
        texts.select("key", "n_bytes", "copies", F.explode("runs").alias("run"))
        .select("key", "n_bytes", "copies", "run.*").join(anchors, "core"),
        "runs",
    )
    mixed = stored(
        runs.where("not uniform").groupBy("core", "content")
        .agg(F.sum("copies").alias("places"), F.min(F.struct("key", "n_bytes", "start", "count")).alias("at")),
        "contents",
    )
    strings = stored(_strings(rows, mixed, length), "strings")
    repeated = strings.groupBy("string").agg(F.sum("places").alias("places")).where("places > 1").select("string")
    found = stored(
        strings.join(repeated, "string").select(F.explode("members").alias("m"))
        .groupBy("m.core", "m.content").agg(F.collect_set("m.number").alias("numbers")),
        "repeated-strings",
    )
    spans = (
        runs.where("uniform").select("key", "n_bytes", "start", "count", F.lit(None).cast("array<int>").alias("numbers"))
        .unionByName(runs.where("not uniform").join(found, ["core", "content"]).select("key", "n_bytes", "start", "count", "numbers"))
        .groupBy("key", "n_bytes").agg(F.collect_list(F.struct("start", "count", "numbers")).alias("found"))
    )
    return _removed(rows.join(spans, ["key", "n_bytes"], "left").select("id", "n_bytes", "sha256", "packed", "found"), length)


def scan_runs(data: np.ndarray, offsets: np.ndarray, length: int, core: int) -> tuple[Runs, np.ndarray]:
    """The runs of all texts and a hash of each run's bytes, found in windows of a bounded size.

    A run that crosses the border of a window is cut there. That makes two runs of it, which other
    steps treat like any others.
    """
    found = []
    for lo in range(0, max(1, len(data)), SCANNED_AT_ONCE):
        part = data[lo : lo + SCANNED_AT_ONCE + length - 1]
        hashes = PrefixHashes(part)
        runs = find_runs(hashes, np.clip(offsets - lo, 0, len(part)), length, core)
        found.append((runs.core, runs.start + lo, runs.count, hashes.of(runs.start, runs.start + runs.count - 1 + length)))
    *runs, content = map(np.concatenate, zip(*found))
    return Runs(*runs), content


def _anchors(docs: DataFrame, length: int, core: int) -> DataFrame:
    """Anchors that occur twice or more, and whether the text around them is always the same."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                runs, content = scan_runs(*text_bytes(piece.column("text")), length, core)
                yield pa.RecordBatch.from_arrays([pa.array(runs.core.view(np.int64)), pa.array(content.view(np.int64))], ["core", "content"])

    return (
        docs.select("text").mapInArrow(scan, "core bigint, content bigint").groupBy("core")
        .agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
        .where("n > 1").select("core", F.expr("a = b").alias("uniform"))
    )


def _texts(docs: DataFrame, anchors: DataFrame, length: int, core: int) -> DataFrame:
    """Each row's size and hash, and if it may repeat something, its compressed text and runs."""
    shared = key_filter(anchors, "core")
    run = pa.struct([("core", pa.int64()), ("content", pa.int64()), ("start", pa.int64()), ("count", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for piece in pieces(batch):
                data, offsets = text_bytes(piece.column("text"))
                runs, content = scan_runs(data, offsets, length, core)
                at = np.flatnonzero(may_contain(shared.value, runs.core))
                start, count = runs.start[at], runs.count[at]
                text = np.searchsorted(offsets, start, "right") - 1
                ends = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
                fields = [pa.array(runs.core[at].view(np.int64)), pa.array(content[at].view(np.int64)), pa.array(start - offsets[text]), pa.array(count.astype(np.int32))]
                own = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                has = np.diff(ends) > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("id"), pa.array(np.array([xxhash.xxh3_64_intdigest(t) for t in own], np.uint64).view(np.int64)), pa.array(np.diff(offsets)),
                        pa.array([None if h else hashlib.sha256(t).hexdigest() for t, h in zip(own, has)], pa.string()),
                        pa.array([pack(t) if h else None for t, h in zip(own, has)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(run))),
                    ],
                    ["id", "key", "n_bytes", "sha256", "packed", "runs"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        scan,
        f"id {kind}, key bigint, n_bytes bigint, sha256 string, packed binary,"
        " runs array<struct<core:bigint,content:bigint,start:bigint,count:int>>",
    )


def _strings(rows: DataFrame, contents: DataFrame, length: int) -> DataFrame:
    """The distinct strings in ``contents`` that each task sees, with their number of places.

    ``members`` says which content each string is from, and its number there.
    """
    member = pa.struct([("core", pa.int64()), ("content", pa.int64()), ("number", pa.int32())])

    def sort(data: list[bytes], names: list[tuple[int, int, int]]) -> pa.RecordBatch:
        joined = np.frombuffer(b"".join(data), np.uint8)
        begins = np.cumsum([0, *map(len, data)])
        counts = np.diff(begins) - length + 1
        owner = np.repeat(np.arange(len(data)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = begins[owner] + number
        order, classes = repeated_classes(joined, PrefixHashes(joined), starts, length)
        source = np.searchsorted(starts, order)
        first = np.flatnonzero(np.diff(classes, prepend=-1))
        core, content, places = (np.array(x, np.int64)[owner[source]] for x in zip(*names))
        fields = [pa.array(core), pa.array(content), pa.array(number[source].astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([xxhash.xxh3_128_digest(joined[s : s + length]) for s in order[first]], pa.binary()),
                pa.array(np.add.reduceat(places, first)),
                pa.ListArray.from_arrays(pa.array(np.append(first, len(order)).astype(np.int32)), pa.StructArray.from_arrays(fields, fields=list(member))),
            ],
            ["string", "places", "members"],
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        data, names, held = [], [], 0
        for batch in batches:
            for packed, wanted in zip(batch.column("packed"), batch.column("wanted")):
                text = unpack(packed.as_py())
                for w in wanted.as_py():
                    data.append(text[w["start"] : w["start"] + w["count"] - 1 + length])
                    names.append((w["core"], w["content"], w["places"]))
                    held += w["count"]
                    if held >= SORTED_AT_ONCE:
                        yield sort(data, names)
                        data, names, held = [], [], 0
        if data:
            yield sort(data, names)

    wanted = contents.groupBy("at.key", "at.n_bytes").agg(
        F.collect_list(F.struct("core", "content", "places", "at.start", "at.count")).alias("wanted")
    )
    texts = rows.where("packed is not null").select("key", "n_bytes", "packed").join(wanted, ["key", "n_bytes"], "left_semi")
    texts = texts.groupBy("key", "n_bytes").agg(F.any_value("packed").alias("packed"))
    return texts.join(wanted, ["key", "n_bytes"]).select("packed", "wanted").mapInArrow(
        scan, "string binary, places bigint, members array<struct<core:bigint,content:bigint,number:int>>"
    )


def _removed(rows: DataFrame, length: int) -> DataFrame:
    """Marks the bytes of the strings ``found`` in each text and takes them out."""
    kind = rows.schema["id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def found_strings(found: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of all strings and whole runs found, and where each text's begin."""
        runs, edges = found.values, found.offsets.to_numpy()
        start, count, numbers = runs.field("start").to_numpy(), runs.field("count").to_numpy(), runs.field("numbers")
        whole = numbers.is_null().to_numpy(zero_copy_only=False)
        n = np.where(whole, 1, np.diff(numbers.offsets.to_numpy()))
        begin = np.repeat(start, n)
        begin[~np.repeat(whole, n)] += numbers.flatten().to_numpy()
        end = begin + length + np.repeat(np.where(whole, count - 1, 0), n)
        return begin, end, np.concatenate([[0], np.cumsum(n)])[edges]

    def remove(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[list[dict], bytes]:
        order = np.argsort(begin, kind="stable")
        begin, end = begin[order], np.maximum.accumulate(end[order])
        first = np.flatnonzero(begin > np.concatenate([[-1], end[:-1]]))
        starts, ends = begin[first].tolist(), end[np.append(first[1:], len(end)) - 1].tolist() if len(first) else []
        kept = b"".join(text[a:b].tobytes() for a, b in zip([0, *ends], [*starts, len(text)]))
        return [{"start": a, "end": b} for a, b in zip(starts, ends)], kept

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            begin, end, of = found_strings(batch.column("found"))
            results = []
            for k, (digest, packed) in enumerate(zip(batch.column("sha256"), batch.column("packed"))):
                if not packed.is_valid:
                    results.append(([], None, digest.as_py()))
                    continue
                text = np.frombuffer(unpack(packed.as_py()), np.uint8)
                spans, kept = remove(text, begin[of[k] : of[k + 1]], end[of[k] : of[k + 1]])
                results.append((spans, kept if spans else None, hashlib.sha256(kept).hexdigest()))
            spans, kept, digests = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(spans, span), pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "spans", "kept", "kept_sha256"],
            )

    return rows.mapInArrow(
        scan, f"doc_id {kind}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary, kept_sha256 string"
    )
