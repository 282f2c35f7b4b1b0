"""Token alignment, ranked search and repeated word passages on odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import ranked_search, repeated_words, token_alignment
from cohortlens.llm.counted_joins import join_counted
from cohortlens.llm.tables import stored
from llm_texts import words


@pytest.fixture(scope="module")
def tokenizer_files(tokenizer_file) -> tuple[str, str]:
    return tokenizer_file, os.path.join(os.path.dirname(tokenizer_file), "piece_bpe_32k.model")


def test_first_of_repeated_passages_stays(spark, odd_documents):
    rows = repeated_words.find_repeated_words(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None and r.doc_id != 9}
    assert by_id[0].n_words == 0 and by_id[0].kept is None
    assert by_id[10].kept == "" and [tuple(s) for s in by_id[10].spans] == [(0, 300)]
    assert by_id[11].kept == "changed end"
    assert sorted(len(r.spans) for r in rows if r.doc_id == 9) == [0, 1]  # one of two equal rows stays whole
    assert by_id[5].kept is None and by_id[17].spans == []


def test_windows_of_other_lengths(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "x b c d e y a b c")], "doc_id int, text string")
    found = {r.doc_id: r for r in repeated_words.find_repeated_words(docs, window=3, first_phrase=1).collect()}
    assert found[1].spans == [] and found[2].kept == "x y"


def test_ranks_of_odd_documents(spark, odd_documents):
    items = spark.createDataFrame(
        [("a", words(300)), ("a", words(300)), ("none", None), (None, "ONE"), ("empty", " ")], "item_id string, text string"
    )
    found = ranked_search.rank_documents(odd_documents, items, top=4).orderBy("item_id", "rank").collect()
    of = lambda item: [(r.rank, r.doc_id) for r in found if r.item_id == item]
    assert [r for r, _ in of("a")] == [1, 2, 3, 4] and [d for _, d in of("a")][:3] == [9, 9, 10]
    assert {d for _, d in of(None)} == {3, 4, 5, 6} and not of("none") and not of("empty")


def test_bounds_keep_every_document_that_may_get_in():
    numbers = np.random.default_rng(3)
    sizes = numbers.integers(0, 9, 500)
    terms = np.concatenate([np.sort(numbers.choice(40, n, replace=False)) for n in sizes])
    bucket = ranked_search.Bucket(np.arange(500), sizes, terms, numbers.integers(1, 10**6, len(terms)))
    for _ in range(50):
        weights = numbers.integers(1, 9_000, 40) * (numbers.random(40) < 0.3)
        chosen = np.flatnonzero(weights)
        scores = bucket.scores(np.arange(500), weights)
        least = int(np.sort(scores)[-10])
        found = bucket.candidates(ranked_search.make_query(chosen, weights[chosen]), max(1, least))
        assert set(np.flatnonzero(scores >= max(1, least))) <= set(found)


def test_pointers_meet_at_the_end_of_each_group():
    a, b = np.array([2, 5, 9, 12, 13]), np.array([1, 4, 6, 9, 13])
    of_a, of_b = token_alignment.group_ends(a, b)
    assert of_a.tolist() == [9, 9, 9, 13, 13] and of_b.tolist() == [9, 9, 9, 9, 13]


def test_tokens_of_odd_texts(spark, odd_documents, tokenizer_files):
    aligned = stored(token_alignment.align_tokens(odd_documents, *tokenizer_files), "aligned")
    rows = aligned.collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.n_links == row.n_a + row.n_b - row.n_groups == sum(link.times for link in row.links)
        assert (row.groups_sha256 == "") == (row.n_a == 0)
    assert {r.doc_id for r in rows if not r.n_a} >= {0, 1, None}


def test_rare_pairs_meet_their_counts(spark, odd_documents, tokenizer_files, monkeypatch):
    aligned = stored(token_alignment.align_tokens(odd_documents, *tokenizer_files), "aligned")
    pairs = stored(token_alignment.count_pairs(aligned), "pairs")
    rated = lambda: sorted(map(tuple, token_alignment.rate_links(aligned, pairs).collect()))
    expected = rated()
    for most in (0, 30):
        monkeypatch.setattr(token_alignment, "COMMON_PAIRS", most)
        assert rated() == expected


def test_tables_without_rows(spark, tokenizer_files):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    assert repeated_words.find_repeated_words(docs).isEmpty()
    assert ranked_search.rank_documents(docs, items).isEmpty()
    assert ranked_search.rank_documents(some, items).isEmpty()
    aligned = token_alignment.align_tokens(docs, *tokenizer_files)
    assert token_alignment.rate_links(aligned, stored(token_alignment.count_pairs(aligned), "pairs")).isEmpty()


def test_common_and_rare_keys_join_alike(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.llm.counted_joins.COMMON_KEYS", 3)
    rows = spark.range(100).select((F.floor(F.sqrt("id"))).alias("key"), "id")
    keyed = rows.groupBy("key").agg(F.count("id").alias("n")).where("key != 7")
    found = join_counted(rows, keyed, ["key"])
    assert sorted(r.id for r in found.collect()) == [k for k in range(100) if not 49 <= k < 64]
