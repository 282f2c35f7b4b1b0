"""Toxic texts by a factorization machine over hashed terms.

A linear model adds up what each term suggests. A factorization machine also learns a small vector
per term, whose products say what two terms mean together, such as an insult next to the name of a
group. Terms are the hashes of words and of their first letters, so that unseen forms of a known
insult still count.

Most terms say nothing about toxicity and would drown the rest in a long text. The model therefore
uses the :data:`TERMS` terms whose presence differs most between the labels, by a likelihood ratio.
It is fitted on at most ``SAMPLE_TEXTS`` texts of each label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.arrays import PrefixHashes, lower_ascii, pieces, text_bytes, word_spans

SAMPLE_TEXTS = 3_000
TERMS = 512
FACTORS = 8
PREFIX_BYTES = (4, 5, 6)
LEAST_RATIO = 12.0
STEPS = 200

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(97, 123), *range(128, 256)]] = True


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of all texts, and the number of the text that each is from."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, before = word_spans(data, offsets, IN_WORD)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    hashes = PrefixHashes(data)
    found = [(hashes.of(starts, ends), text)]
    for size in PREFIX_BYTES:
        long = np.flatnonzero(ends - starts > size)
        found.append((hashes.of(starts[long], starts[long] + size) ^ np.uint64(size), text[long]))
    return np.concatenate([h for h, _ in found]), np.concatenate([t for _, t in found])


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`text_terms`, with each term of a text once."""
    hashes, text = text_terms(texts)
    order = np.lexsort((text, hashes))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[first], text[first]


@dataclass
class FactorizationMachine:
    """Weights and vectors of the chosen terms; ``terms`` are sorted hashes."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text the probability that it is toxic."""
        hashes, text = text_terms(texts)
        rows, columns = self.present(hashes, text)
        linear, total, squares = np.zeros(len(texts)), np.zeros((len(texts), FACTORS)), np.zeros(len(texts))
        np.add.at(linear, rows, self.weights[columns])
        np.add.at(total, rows, self.vectors[columns])
        np.add.at(squares, rows, (self.vectors[columns] ** 2).sum(1))
        return _sigmoid(self.bias + linear + ((total**2).sum(1) - squares) / 2)

    def present(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which text has which chosen term, each pair once."""
        if not len(self.terms):
            return np.zeros(0, int), np.zeros(0, int)
        likely = np.zeros(1 << 16, bool)
        likely[self.terms & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(likely[hashes & np.uint64(0xFFFF)])
        column = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        same = self.terms[column] == hashes[at]
        pair = np.unique(text[at[same]] * len(self.terms) + column[same])
        return pair // len(self.terms), pair % len(self.terms)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def choose_terms(hashes: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Terms whose share of texts differs most between the labels, sorted by hash.

    ``hashes`` holds each term of a text once.
    """
    terms, number = np.unique(hashes, return_inverse=True)
    toxic = np.bincount(number, labels[text], len(terms))
    clean = np.bincount(number, minlength=len(terms)) - toxic
    n = np.array([max(1, labels.sum()), max(1, (1 - labels).sum())], float)
    ratio = np.zeros(len(terms))
    for seen, size in ((toxic, n[0]), (clean, n[1])):
        for part, share, common in ((seen, seen / size, (toxic + clean) / n.sum()), (size - seen, 1 - seen / size, 1 - (toxic + clean) / n.sum())):
            ratio += 2 * part * np.log(np.maximum(share, 1e-12) / np.maximum(common, 1e-12))
    best = np.argsort(-ratio, kind="stable")[:TERMS]
    return np.sort(terms[best[ratio[best] >= LEAST_RATIO]])


def fit(texts: list[str], labels: list[int], ridge: float = 2e-4) -> FactorizationMachine:
    """A model from labelled texts, by Adam on the logistic loss over all of them.

    Both labels weigh the same, however many texts each has, so scores do not depend on their ratio.
    Without texts of both labels nothing tells them apart, and every text scores the same.
    """
    y = np.array(labels, float)
    column = pa.array(texts, pa.string())
    parts = [column.slice(at, 100) for at in range(0, len(column), 100)]
    if not 0 < y.sum() < len(y):
        none = np.zeros(0)
        return FactorizationMachine(none.astype(np.uint64), 4.0 if y.sum() else -4.0, none, np.zeros((0, FACTORS)))
    found = [distinct_terms(p) for p in parts]
    hashes = np.concatenate([h for h, _ in found])
    text = np.concatenate([t + 100 * k for k, (_, t) in enumerate(found)])
    del found
    model = FactorizationMachine(choose_terms(hashes, text, y), 0.0, np.zeros(0), np.zeros(0))
    rows, columns = model.present(hashes, text)
    x = np.zeros((len(y), len(model.terms)), np.float32)
    x[rows, columns] = 1
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    vectors = np.random.default_rng(3).normal(0, 0.05, (x.shape[1], FACTORS))
    values = [v.astype(np.float32) for v in (np.zeros(1), np.zeros(x.shape[1]), vectors)]
    means, spreads = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        bias, weights, vectors = values
        sums = x @ vectors
        p = _sigmoid(bias + x @ weights + ((sums**2).sum(1) - x @ (vectors**2).sum(1)) / 2)
        error = (share * (p - y)).astype(np.float32)
        pull = x.T @ error
        slopes = [error.sum()[None], pull + ridge * weights, x.T @ (error[:, None] * sums) - pull[:, None] * vectors + ridge * vectors]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            spreads[k] = 0.999 * spreads[k] + 0.001 * slope**2
            step_size = 0.05 * (means[k] / (1 - 0.9**step)) / (np.sqrt(spreads[k] / (1 - 0.999**step)) + 1e-8)
            values[k] = (values[k] - step_size).astype(np.float32)
    model.bias, model.weights, model.vectors = float(values[0][0]), values[1], values[2]
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``score`` of every row: how likely its whole text is toxic.

    Null texts score as empty ones. Only the text matters, so equal texts score the same.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(shared.value.scores(piece.column(1)))], ["doc_id", "score"])

    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(score, f"doc_id {id_type}, score double")
