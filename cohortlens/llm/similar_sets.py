"""Near-duplicate groups: documents linked by the Jaccard similarity of their word shingles.

Two sets that link differ in few elements. If all possible shingles are split by a hash into one
segment more than that, a linked pair has the same subset in at least one segment. Each set is
therefore indexed by the hashes of its segments' subsets, and only sets that share one are compared.
How many differences are possible depends on the sizes, so sets are segmented by size band, and also in
the bands of all smaller sets that they may link with. Some segments may instead be twice as wide and also indexed with each
one element left out, which tolerates a difference; :func:`allocate` uses them where they cost less.
A segment can also be empty. Very many sets would share that, so it is no entry. A set with so many
empty segments that differences could hit all others has these indexed with each one element left out
as well. In the rare case that differences could hit all of them twice, the set also has entries for its
empty segments, which only such sets have. So no two linked sets are without a common entry.

Groups of near copies can be very large, so their pairs are never listed. Each index entry elects a
hub, and its members are compared with the hub only, on their actual texts. Linked sets are merged
into components. Entries that still span several components go on without their former hubs, with
more new ones each time, until every two members are compared or in one component. A short sketch
of each set rules out most pairs that do not link, and a longer one most of the others, before their
texts are needed.

Equal sets are one node throughout. A filter of fixed size keeps most index entries that a single set
has from being written at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import (
    SPACES,
    PrefixHashes,
    lower_ascii,
    mix,
    pieces,
    text_bytes,
    windows,
    word_spans,
    word_table,
)
from cohortlens.llm.components import connected_components
from cohortlens.llm.shared_keys import key_filter, may_contain
from cohortlens.llm.tables import stored, stored_without_steps

BAND_GROWTH = 1.4
COMPARISON_COST = 50
# How many hubs an entry has in each turn, at most. A few at first: they join most copies, which spares comparisons.
FIRST_HUBS, HUB_GROWTH = (1, 8), 64
BROADCAST_ROWS = 1_000_000
# Shingles are kept as 52-bit hashes, which leaves 12 bits for the text's number in a batch.
TEXTS = 4_096
TOKEN_BITS = np.uint64(52)
# Texts are turned into sets this many bytes at a time: less memory for each task, and no slower.
SET_BYTES = 1 << 18
SKETCH = ("a", "b", "c", "d")
# Words of 64 bits in a long sketch. It tells little about sets of more elements than ``SKETCHED``.
LONG_SKETCH, SKETCHED = 16, 2_000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to ``TEXTS`` texts, as (text, hash) in sorted order, and set sizes.

    A text with fewer words than a shingle is one shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, before = word_spans(data, offsets, word_table(SPACES))
    hashes = PrefixHashes(data, SET_BYTES).of(starts, ends)
    n = np.diff(before)
    text = np.repeat(np.arange(len(texts)), n)
    shingles = windows(hashes, words)
    whole = text[: len(shingles)] == text[words - 1 :] if len(shingles) else np.zeros(0, bool)
    found, owner = [shingles[whole]], [text[: len(shingles)][whole]]
    for size in range(1, words):
        short = before[:-1][n == size]
        if len(short):
            found.append(windows(hashes, size)[short] ^ np.uint64(size))
            owner.append(np.flatnonzero(n == size))
    own = np.concatenate(owner).astype(np.uint64)
    sets = np.unique((own << TOKEN_BITS) | (np.concatenate(found) >> (np.uint64(64) - TOKEN_BITS)))
    return sets, np.bincount((sets >> TOKEN_BITS).astype(np.int64), minlength=len(texts))


def most_differences(total: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many elements two linked sets of ``total`` elements together can differ in."""
    return (100 - percent) * total // (100 + percent)


def allocate(differences: int, size: int) -> tuple[int, int]:
    """How many plain and how many wide segments find sets with so many differences, cheapest first.

    A wide segment replaces two plain ones but has an entry for each element left out. Against that
    stands that plain segments are smaller and more often alike by accident, for example empty, which
    costs a comparison.
    """
    mean = size / (differences + 1)

    def cost(wide: int) -> float:
        plain = differences + 1 - 2 * wide
        return plain * (1 + COMPARISON_COST * np.exp(-mean)) + wide * (
            (1 + 2 * mean) * (1 + COMPARISON_COST * np.exp(-2 * mean))
        )

    wide = min(0, (differences + 1) // 2, key=cost)  # the cost is linear in between
    return differences + 1 - 2 * wide, wide


@lru_cache(maxsize=4)
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each band its smallest size, the largest size that can link into it, and its segments."""
    least, most, plain, wide = [1], [], [], []
    while least[-1] < 1 << 40:
        low = least[-1]
        high = max(low, int(low * BAND_GROWTH))
        least.append(high + 1)
        most.append(high * 100 // percent)
        a, b = allocate(most_differences(high + most[-1], percent), low)
        plain.append(a)
        wide.append(b)
    return tuple(np.array(x, np.int64) for x in (least[:-1], most, plain, wide))


def subset_hashes(
    parts: np.ndarray, band: np.ndarray, text: np.ndarray, part: np.ndarray, tokens: np.ndarray, salt: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For sets cut into ``parts`` each: of every part its text, name, sum and number of elements, and
    of every element the row of its part."""
    base = np.cumsum(parts) - parts
    of = np.repeat(np.arange(len(parts)), parts)
    at = base[text] + part
    sums = np.zeros(len(of), np.uint64)
    np.add.at(sums, at, tokens)
    number = (np.arange(len(of)) - base[of]).astype(np.uint64)
    name = mix((band[of].astype(np.uint64) << np.uint64(40)) + number + np.uint64(salt))
    return of, name, sums, np.bincount(at, minlength=len(of)), at


def index_entries(sets: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index entries of all sets, the text of each, and how many segments of each set have an entry.

    The last counts a set's own band, and is 0 where that has wide segments.
    """
    least, most, plain, wide = size_bands(percent)
    own_band = np.searchsorted(least, sizes, "right") - 1
    text = (sets >> TOKEN_BITS).astype(np.int64)
    tokens = mix(sets << (np.uint64(64) - TOKEN_BITS))
    found, owner, indexed = [], [], []
    in_band = lambda band: (sizes > 0) & (band >= 0) & (sizes <= most[band])
    lower = takewhile(lambda band: in_band(band).any(), (own_band - k for k in count(1)))
    for band in (own_band, *lower):
        member = in_band(band)
        # The most differences from a set that it links with: one of this band, or else a larger one.
        partner = np.where(band == own_band, sizes * 100 // percent, least[band + 1] - 1)
        differences = most_differences(sizes + partner, percent)
        use = member[text]
        t, x = text[use], tokens[use]
        b = band[t]
        slot = (mix(x ^ (b + 1).astype(np.uint64)) >> np.uint64(11)) % (plain[b] + 2 * wide[b]).astype(np.uint64)
        slot = slot.astype(np.int64)
        segment = np.where(slot < plain[b], slot, plain[b] + (slot - plain[b]) // 2)
        segments = np.where(member, plain[band] + wide[band], 0)
        of, name, sums, elements, at = subset_hashes(segments, band, t, segment, x, 1)
        filled = elements > 0
        indexed.append(np.where(wide[band] == 0, np.bincount(of[filled], minlength=len(sizes)), 0))
        found.append(mix(sums ^ name)[filled])
        owner.append(of[filled])
        # Without a common entry, each filled segment has a difference, and each wide one with two elements has two.
        is_wide = np.zeros(len(of), bool)
        is_wide[at] = slot >= plain[b]
        hit = np.bincount(of, np.minimum(elements, 1 + is_wide), len(sizes))
        left_out = ((slot >= plain[b]) | (hit <= differences)[t]) & (elements[at] > 1)
        if left_out.any():
            at = at[left_out]
            found.append(mix((sums[at] - x[left_out]) ^ name[at]))
            owner.append(t[left_out])
        # With one element left out everywhere, only sets that differences can hit twice in each segment still miss.
        sparse = member & (np.bincount(of, np.minimum(elements, 2), len(sizes)) <= differences)
        if sparse.any():
            use = sparse[t]
            slots = np.where(sparse, plain[band] + 2 * wide[band], 0)
            of, name, sums, *_ = subset_hashes(slots, band, t[use], slot[use], x[use], 1 << 39)
            found.append(mix(sums ^ name))
            owner.append(of)
    return np.concatenate(found), np.concatenate(owner), indexed[0]


def fingerprints(sets: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each set."""
    out = np.zeros(n, np.uint64)
    np.add.at(out, (sets >> TOKEN_BITS).astype(np.int64), mix((sets << (np.uint64(64) - TOKEN_BITS)) + np.uint64(5)))
    return mix(out)


def bitmaps(sets: np.ndarray, n: int, size: int) -> np.ndarray:
    """A bitmap of each set, as ``size`` integers of 64 bits, in which every element flips one bit.

    Two sets differ in at least as many elements as their bitmaps do in bits.
    """
    width = 64 * size
    tokens = mix((sets << (np.uint64(64) - TOKEN_BITS)) + np.uint64(9))
    bit = (sets >> TOKEN_BITS).astype(np.int64) * width + (tokens % np.uint64(width)).astype(np.int64)
    flipped = (np.bincount(bit, minlength=n * width) & 1).astype(np.uint8)
    return np.packbits(flipped).view(np.int64).reshape(n, size)


def sketches(sets: np.ndarray, n: int) -> pa.StructArray:
    """A short bitmap of each set."""
    words = bitmaps(sets, n, len(SKETCH))
    return pa.StructArray.from_arrays([pa.array(words[:, k]) for k in range(len(SKETCH))], names=list(SKETCH))


def _small_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batch, size=SET_BYTES):
        for at in range(0, piece.num_rows, TEXTS):
            yield piece.slice(at, TEXTS)


def linked_pairs(a: pa.Array, b: pa.Array, words: int, percent: int) -> np.ndarray:
    """Whether the texts ``a`` and ``b`` link, pair by pair."""
    (first, n), (second, m) = shingle_sets(a, words), shingle_sets(b, words)
    common = np.bincount((np.intersect1d(first, second, True) >> TOKEN_BITS).astype(np.int64), minlength=len(a))
    return 100 * common >= percent * (n + m - common)


def describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (``id, text``) its set's size ``n`` and hash ``print``, its sketches, the index
    entries that it may share with another set, and, if there are any, its compressed text."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _small_pieces(batch):
                sets, sizes = shingle_sets(piece.column("text"), words)
                keys = index_entries(sets, sizes, percent)[0]
                for at in range(0, len(keys), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + 100_000].view(np.int64) >> 16)], ["entry"])

    # For the filter 48 bits of an entry will do; they leave less to shuffle.
    shared = docs.select("text").mapInArrow(entries, "entry bigint").groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared_entries = key_filter(stored(shared.select("entry"), "shared-entries"), "entry")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for piece in _small_pieces(batch):
                sets, sizes = shingle_sets(piece.column("text"), words)
                keys, owner, segments = index_entries(sets, sizes, percent)
                seen = may_contain(shared_entries.value, (keys.view(np.int64) >> 16).view(np.uint64))
                keys, owner = keys[seen], owner[seen]
                order = np.argsort(owner, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))]).astype(np.int32)
                has = np.diff(ends) > 0
                texts = [pack((t.as_py() or "").encode()) if h else None for t, h in zip(piece.column("text"), has)]
                long = pa.FixedSizeListArray.from_arrays(pa.array(bitmaps(sets, len(sizes), LONG_SKETCH).ravel()), LONG_SKETCH)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("row"), piece.column("id"), pa.array(sizes), pa.array(fingerprints(sets, len(sizes)).view(np.int64)),
                        pa.array(segments), sketches(sets, len(sizes)), long.cast(pa.list_(pa.int64())),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64))), pa.array(texts, pa.binary()),
                    ],
                    ["row", "id", "n", "print", "segments", "sketch", "long_sketch", "entries", "packed"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    sketch = ",".join(f"{part}:bigint" for part in SKETCH)
    return docs.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
        mark,
        f"row bigint, id {kind}, n bigint, print bigint, segments bigint, sketch struct<{sketch}>, long_sketch array<bigint>,"
        " entries array<bigint>, packed binary",
    )


def sent_if_few(df: DataFrame) -> DataFrame:
    """``df``, sent to every task if its rows are few. That spares shuffling the rows it is joined with."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def compare(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs`` (``id, hub``) of ``nodes`` with a boolean ``linked``, judged on their texts in ``rows``."""
    kind = nodes.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            size = 0
            texts: list[tuple[str, str]] = []
            first = 0
            for row in range(batch.num_rows):
                texts.append(tuple(unpack(batch.column(c)[row].as_py()).decode() for c in ("a", "b")))
                size += len(texts[-1][0]) + len(texts[-1][1])
                if size > SET_BYTES or len(texts) == TEXTS or row + 1 == batch.num_rows:
                    linked = linked_pairs(pa.array([t[0] for t in texts]), pa.array([t[1] for t in texts]), words, percent)
                    own = batch.slice(first, len(texts))
                    yield pa.RecordBatch.from_arrays([own.column("id"), own.column("hub"), pa.array(linked)], ["id", "hub", "linked"])
                    texts, size, first = [], 0, row + 1

    # Sending a bounded number of pairs to the texts spares shuffling all texts for the few that matter.
    few = F.broadcast if pairs.count() <= BROADCAST_ROWS else lambda df: df
    own = nodes.select("id", "row")
    members = rows.select("row", F.col("packed").alias("a")).join(few(pairs.join(own, "id")), "row").drop("row")
    hubs = pairs.select(F.col("hub").alias("id")).distinct().join(own, "id").select(F.col("id").alias("hub"), "row")
    both = members.join(rows.select("row", F.col("packed").alias("b")).join(few(hubs), "row").drop("row"), "hub")
    return both.select("id", "hub", "a", "b").mapInArrow(judge, f"id {kind}, hub {kind}, linked boolean")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their common shingles are at least ``percent`` % of all their shingles.
    ``component_id`` is the smallest id that links lead to, a document's own included. Null, empty
    and wordless texts have no shingles and stay alone. A row without id belongs to the component of
    documents with the same shingles, or else to none (null). Repeated rows each keep their result.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return stored_without_steps(docs.sparkSession, "groups", lambda: _grouped(texts, words, percent))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` of ``docs`` (``id, text``), read from the steps stored for it."""
    rows = stored(describe(docs, words, percent), "sets")
    indexed = rows.where("id is not null and size(entries) > 0")
    copied = stored(
        indexed.groupBy("n", "print").agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("n", "print", F.col("first.row").alias("first")),
        "copied",
    )
    # Of equal sets the one with the smallest id stands for all. Only what names a set is shuffled to find it.
    distinct = indexed.join(sent_if_few(copied), ["n", "print"], "left").where("first is null or first = row")
    of_large = F.when(F.col("n") > SKETCHED, F.col("entries")).alias("entries")
    nodes = stored(distinct.select("id", "row", "n", "segments", "sketch", "long_sketch", of_large), "nodes")
    component = nodes.select("id", "n", "sketch", F.col("id").alias("component"))
    compared = None
    for turn in count():
        if turn == 0:
            entries = distinct.select("id", "n", "sketch", F.explode("entries").alias("entry"))
        else:
            entries = members.join(component, "id")
        if turn < 2:  # most rows are in these turns: the hubs are chosen from the same shuffled rows that they then join
            entries = entries.repartition("entry")
        if turn == 0:
            entries = entries.withColumn("component", F.col("id"))
        spanning = stored(_candidates(entries.join(_hubs(entries, turn), "entry"), percent), "members")
        if spanning.isEmpty():
            break
        pairs = spanning.select("id", F.explode("candidates").alias("hub")).groupBy("id", "hub").count()
        pairs = _possible(pairs, nodes, percent, compared)
        if turn == 0:  # one hub each is enough to join most copies, and spares the comparisons with others
            pairs = pairs.groupBy("id").agg(F.max(F.struct("count", "hub")).alias("best")).select("id", "best.hub")
        else:  # by now each hub is compared with all others of its entry
            spanning = spanning.where("not is_hub")
        members = spanning.select("id", "entry")
        pairs = stored(pairs.select("id", "hub"), "pairs")
        if pairs.isEmpty():
            continue
        judged = stored(compare(pairs, nodes, rows, words, percent), "compared")
        compared = judged if compared is None else compared.unionByName(judged)
        own, hubs = (component.select(F.col("id").alias(k), F.col("component").alias(v)) for k, v in (("id", "a"), ("hub", "b")))
        links = stored(judged.where("linked").join(own, "id").join(hubs, "hub").select("a", "b").distinct(), "links")
        if not links.isEmpty():
            joined = connected_components(links).select(F.col("id").alias("component"), F.col("component").alias("into"))
            component = stored(
                component.join(joined, "component", "left")
                .select("id", "n", "sketch", F.coalesce("into", "component").alias("component")),
                "components",
            )
    # Copies of a node share its component; sets that share nothing are components of equal sets.
    alone = rows.where("id is not null and n > 0").groupBy("n", "print").agg(F.min("id").alias("first"))
    named = stored(
        alone.join(component.select(F.col("id").alias("first"), "component"), "first", "left")
        .select("n", "print", F.coalesce("component", "first").alias("component")),
        "named",
    )
    return rows.join(named, ["n", "print"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component")).alias("component_id"),
    )


def _hubs(entries: DataFrame, turn: int) -> DataFrame:
    """``entry, hubs`` for the entries that span several components: one hub, later more and more."""
    most = FIRST_HUBS[turn] if turn < len(FIRST_HUBS) else FIRST_HUBS[-1] * HUB_GROWTH ** (turn - len(FIRST_HUBS) + 1)
    hub = (F.min if turn % 2 == 0 else F.max)(F.struct("n", "id", "component", "sketch"))
    parts = [F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(most)).alias("part")] if turn else []
    return (
        entries.groupBy("entry", *parts)
        .agg(hub.alias("hub"), F.min("component").alias("a"), F.max("component").alias("b"))
        .groupBy("entry").agg(F.collect_list("hub").alias("hubs"), F.min("a").alias("a"), F.max("b").alias("b"))
        .where("a < b").select("entry", "hubs")
    )


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """``members`` of index entries with the hubs that each may link to, by size and sketch.

    Two hubs of an entry are a pair once, not twice.
    """

    def may_link(hub: Column) -> Column:
        n = F.col("n") + hub["n"]
        flipped = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(hub["sketch"][k])) for k in SKETCH), F.lit(0))
        return (
            (hub["component"] != F.col("component")) & (~F.col("is_hub") | (hub["id"] < F.col("id")))
            & (F.least(hub["n"], F.col("n")) * 100 >= F.greatest(hub["n"], F.col("n")) * percent)
            & (flipped * (100 + percent) <= n * (100 - percent))
        )

    return members.withColumn("is_hub", F.exists("hubs", lambda hub: hub["id"] == F.col("id"))).select(
        "id", "entry", "is_hub", F.transform(F.filter("hubs", may_link), lambda hub: hub["id"]).alias("candidates")
    )


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int, compared: DataFrame | None) -> DataFrame:
    """``pairs`` not compared yet whose long sketches, or common index entries, allow a link.

    Each difference changes one segment at most, so a linked pair has all other entries in common. That
    is asked of large sets only, since entries take more space than the sketches of smaller ones.
    """
    if compared is not None:
        pairs = pairs.join(compared.select("id", "hub"), ["id", "hub"], "left_anti")
        pairs = pairs.join(compared.select(F.col("hub").alias("id"), F.col("id").alias("hub")), ["id", "hub"], "left_anti")
    pairs = stored(pairs, "candidates")
    few = pairs.count() <= BROADCAST_ROWS

    def sets(name: str) -> DataFrame:
        """The sets on one side of the pairs. If these are few, the others are left out before the shuffle."""
        ids = pairs.select(F.col(name).alias("id")).distinct()
        some = nodes.join(F.broadcast(ids), "id", "left_semi") if few else nodes
        return some.select(F.col("id").alias(name), F.struct("n", "segments", "long_sketch", "entries").alias(f"{name}_set"))

    a, b = F.col("id_set"), F.col("hub_set")
    differences = F.floor((100 - percent) * (a["n"] + b["n"]) / (100 + percent))
    flipped = F.aggregate(
        F.zip_with(a["long_sketch"], b["long_sketch"], lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    segments = F.when(a["n"] <= b["n"], a["segments"]).otherwise(b["segments"])
    common = F.size(F.array_intersect(a["entries"], b["entries"]))
    return (
        pairs.join(sets("id"), "id").join(sets("hub"), "hub")
        .where(flipped <= differences)
        .where(a["entries"].isNull() | b["entries"].isNull() | (common >= segments - differences))
    )
