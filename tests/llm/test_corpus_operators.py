"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import repeated_text, similar_sets, suffixes
from cohortlens.llm.arrays import PrefixHashes
from cohortlens.llm.components import connected_components
from cohortlens.sources.workspace import work_dir
from llm_texts import words


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


def expected_groups(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and group[i] < group[j] and 100 * len(a & b) >= percent * len(a | b):
                    group[j], changed = group[i], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def family(seed):
    """A text and copies with more and more of its words changed."""
    base = words(150, seed).split()
    for k in range(25):
        own = base.copy()
        for j in range(k // 3):
            own[(k * 31 + j * 17) % len(own)] = f"w{seed}x{k}y{j}"
        yield " ".join(own)


def scattered(seed, n=24):
    """Copies of a text that each differ from it in one to three places: only some pairs link."""
    base = words(120, seed).split()
    for k in range(n):
        own = base.copy()
        for j in range(1 + k % 3):
            own[(k * 37 + j * 53 + seed) % len(own)] = f"s{seed}x{k}y{j}"
        yield " ".join(own[: len(own) - k % 5])


def test_near_duplicates_equal_brute_force(spark, odd_documents):
    rows = [(1000 + 100 * f + k, t) for f in range(4) for k, t in enumerate(family(f))]
    rows += [(2000 + 100 * f + k, t) for f in range(3) for k, t in enumerate(scattered(f + 50))]
    rows += [(3000 + k, " ".join(f"t{(k // 4 + j) % 40}" for j in range(8 + k % 7))) for k in range(80)]
    rows += [(r.doc_id, r.text) for r in odd_documents.where("doc_id is not null").distinct().collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for size, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.near_duplicates(docs, size, percent).collect()}
        assert found == expected_groups(rows, size, percent)


def test_near_duplicates_of_large_sets_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SKETCHED", 100)
    monkeypatch.setattr(similar_sets, "BROADCAST_ROWS", 0)
    rows = list(enumerate([*family(3), *scattered(4), *family(3)]))
    found = similar_sets.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows, 5, 80)


def test_texts_with_too_many_differences_are_not_compared(spark, monkeypatch):
    compared = []
    compare = similar_sets.compare
    monkeypatch.setattr(similar_sets, "compare", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    rows = [(k, words(480, 7) + " " + words(120, 20 + k)) for k in range(6)]  # two thirds of their shingles are common
    found = similar_sets.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert not compared


def test_sketches_never_differ_more_than_their_sets():
    texts = [t for f in range(6) for t in family(f)] + ["", "one", None]
    sets, sizes = similar_sets.shingle_sets(pa.array(texts, pa.string()), 3)
    sketches = similar_sets.sketches(sets, len(sizes)).to_pylist()
    own = [set(shingles(t, 3)) for t in texts]
    for a, x in zip(own, sketches):
        for b, y in zip(own, sketches):
            flipped = sum(((x[k] ^ y[k]) & (2**64 - 1)).bit_count() for k in similar_sets.SKETCH)
            assert flipped <= len(a ^ b)


@pytest.mark.parametrize("percent", [50, 70, 80, 90])
def test_linked_sets_always_share_an_index_entry(percent):
    random = np.random.default_rng(percent)
    sets, sizes = [], []
    for _ in range(2000):  # pairs that differ as much as linked sets may
        n = int(random.integers(1, 40))
        union = int(random.integers(n, n * 100 // percent + 1))
        common = -(-percent * union // 100)
        elements = random.permutation(np.unique(random.integers(0, 1 << 52, union, dtype=np.uint64)))
        for part in (elements[:n], np.concatenate([elements[:common], elements[n:]])):
            sets.append(np.sort(part) | np.uint64(len(sizes) << 52))
            sizes.append(len(part))
    entries, owner, _ = similar_sets.index_entries(np.concatenate(sets), np.array(sizes), percent)
    of = [set() for _ in sizes]
    for entry, text in zip(entries.tolist(), owner.tolist()):
        of[text].add(entry)
    assert all(a & b for a, b in zip(of[::2], of[1::2]))


def test_near_duplicates_on_odd_rows(spark, odd_documents):
    found = similar_sets.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(r.component_id is None for r in found if r.doc_id is None)
    assert similar_sets.near_duplicates(odd_documents.limit(0)).count() == 0


def test_near_duplicates_leave_only_their_result_on_disk(spark):
    docs = spark.createDataFrame(list(enumerate([*family(3), *scattered(4)])), "doc_id int, text string")
    folder = Path(work_dir(spark).removeprefix("file:"), "llm")
    before = set(folder.glob("*"))
    groups = similar_sets.near_duplicates(docs)
    left = set(folder.glob("*")) - before
    assert [path.name.partition("-")[0] for path in left] == ["groups"]
    assert groups.count() == docs.count()


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def expected_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


def test_repeated_passages_equal_brute_force(spark, odd_documents):
    passage = words(40, 77)
    texts = [r.text for r in odd_documents.select("text").collect()]
    texts += [words(20, k) + " " + passage[k : 200 + k] + " " + words(30, k + 500) for k in range(30)]
    texts += [passage[:60], "abc" * 100, "ab" * 200 + "c", "é" * 90]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string").repartition(4)
    for length in (50, 120):
        found = {r.doc_id: r for r in repeated_text.find_repeats(docs, length).collect()}
        for k, kept in enumerate(expected_repeats(texts, length)):
            own, data = found[k], (texts[k] or "").encode()
            assert own.n_bytes == len(data) and (own.kept if own.spans else data) == kept
            assert own.n_bytes - sum(s.end - s.start for s in own.spans) == len(kept)
    assert repeated_text.find_repeats(docs.limit(0)).count() == 0
    assert repeated_text.find_repeats(odd_documents).count() == odd_documents.count()


def test_suffix_order_sorts_bytes():
    data = np.frombuffer((words(200) + "abab" * 40).encode(), np.uint8)
    starts = np.arange(len(data) - 30)
    order = suffixes.suffix_order(data, PrefixHashes(data), starts, 30)
    text = data.tobytes()
    assert [text[k : k + 30] for k in order] == sorted(text[k : k + 30] for k in starts)
