"""The registered corpus queries against plain Python over the same tables, column by column."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cohortlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {chr(c): chr(c + 32) for c in range(65, 91)}


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def result(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_repeated_word_passages(spark, folder):
    documents = [(d["doc_id"], WORD.findall(d["text"] or "")) for d in table(folder, "documents")]
    named = [doc_id for doc_id, _ in documents if doc_id is not None]
    if len(set(named)) < len(named) or len(named) < len(documents):
        pytest.skip("the order of rows with one id is left open")
    seen, expected = set(), Counter()
    for doc_id, words in sorted(documents):
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[doc_id, len(words), len(gone), sha(kept)] += 1
    assert result(queries.repeated_word_passages(spark, folder)) == expected


def test_best_documents(spark, folder):
    terms = lambda text: Counter("".join(SMALL.get(c, c) for c in t) for t in TERM.findall(text or ""))
    documents = [(d["doc_id"], terms(d["text"])) for d in table(folder, "documents")]
    n_docs = sum(1 for _, t in documents if t)
    length = sum(t.total() for _, t in documents)
    holders = Counter(term for _, t in documents for term in t)
    expected = Counter()
    for item_id, text in {(i["item_id"], i["text"]) for i in table(folder, "benchmark")}:
        own = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms(text)}
        ranked = []
        for doc_id, counts in documents:
            m = 50 + 50 * counts.total() * n_docs // length
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t, w in own.items() if counts[t])
            if score:
                ranked.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(ranked, key=lambda r: (*r[:2], r[2] or 0))[:50], 1):
            expected[item_id, rank, doc_id, -score] += 1
    assert result(queries.best_documents(spark, folder)) == expected


def test_aligned_tokens(spark, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    where = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{where}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{where}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}

    def piece_bytes(k: int) -> bytes:
        piece = second.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(k) else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for d in table(folder, "documents"):
        links, groups, a, b = [], [], [], []
        if d["text"]:
            a = first.encode(" " + d["text"], add_special_tokens=False).ids
            b = second.encode(d["text"])
            a_bytes, b_bytes = [bytes(byte_of[c] for c in first.id_to_token(t)) for t in a], [piece_bytes(t) for t in b]
            whole = (" " + d["text"]).encode()
            if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
                a, b = [], []
        i = j = at = other = 0
        group = ([], [])
        while i < len(a):
            links.append((a[i], b[j]))
            a_end, b_end = at + len(a_bytes[i]), other + len(b_bytes[j])
            if a_end <= b_end:
                group[0].append(a[i])
                i, at = i + 1, a_end
            if b_end <= a_end:
                group[1].append(b[j])
                j, other = j + 1, b_end
            if a_end == b_end:
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                group = ([], [])
        counts.update(set(links))
        rows.append((d["doc_id"], len(a), len(b), groups, links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    expected = Counter(
        (doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), sha(";".join(groups)) if groups else "")
        for doc_id, n_a, n_b, groups, links in rows
    )
    assert result(queries.aligned_tokens(spark, folder)) == expected
