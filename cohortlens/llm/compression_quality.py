"""Text quality from compression.

A text compresses best with a dictionary of similar text. Two zstandard dictionaries are built, one
from texts labelled good and one from texts labelled bad. The difference between the sizes a text
compresses to, per byte of text, says which kind it is closer to, and a logistic curve fitted on
other labelled texts turns that into a probability.

Texts are compressed in blocks of :data:`BLOCK_BYTES`, each with a fresh dictionary, because a long
text would otherwise soon serve as its own. The model is fitted on at most ``SAMPLE_TEXTS`` texts of
each label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_TEXTS = 3_000
BLOCK_BYTES = 1_024
DICTIONARY_BYTES = 65_536
LEVEL = 3


@dataclass
class CompressionModel:
    """Dictionaries of good and bad text, and the curve from measurements to a probability."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def scorer(self):
        """A function from a text to its probability of being good."""
        measure = _measurer(self.good, self.bad)

        def score(text: str | None) -> float:
            x = (measure(text) - self.centre) / self.scale
            return float(1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30))))

        return score


def _measurer(good: bytes, bad: bytes):
    """A function from a text to its size difference and its compressed size, each per byte."""

    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=own, write_content_size=False)

    with_good, with_bad = compressor(good), compressor(bad)

    def measure(text: str | None) -> np.ndarray:
        data = (text or "").encode()
        sizes = np.zeros(2)
        for at in range(0, len(data), BLOCK_BYTES):
            block = data[at : at + BLOCK_BYTES]
            sizes += len(with_good.compress(block)), len(with_bad.compress(block))
        n = max(1, len(data))
        return np.array([(sizes[1] - sizes[0]) / n, sizes[0] / n, sizes[1] / n, 1 / n])

    return measure


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with the intercept last, by Newton's method.

    Both labels weigh the same in total, so that the rarer one is not ignored.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (share * (p - y)) + ridge * weights
        curvature = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(texts: list[str], labels: list[int]) -> CompressionModel:
    """A model from labelled texts: even ones fill the dictionaries, odd ones fit the curve.

    With a label missing, the model has nothing to compare and scores every text near one half.
    """
    good, bad = ([t.encode() for t, l in zip(texts, labels) if l == label] for label in (1, 0))

    def dictionary(samples: list[bytes]) -> bytes:
        each = max(256, DICTIONARY_BYTES // max(1, len(samples)))
        parts = [s[len(s) // 2 :][:each] for s in samples]  # from the middle, past headings
        return b"\n".join(parts)[:DICTIONARY_BYTES] or b"\n" * 8

    contents = dictionary(good[::2]), dictionary(bad[::2])
    rest = good[1::2] + bad[1::2]
    if not good[1::2] or not bad[1::2]:
        return CompressionModel(*contents, np.zeros(5), np.zeros(4), np.ones(4))
    measure = _measurer(*contents)
    x = np.array([measure(s.decode()) for s in rest])
    y = np.array([1] * len(good[1::2]) + [0] * len(bad[1::2]))
    centre, scale = x.mean(0), x.std(0) + 1e-9
    return CompressionModel(*contents, fit_logistic((x - centre) / scale, y), centre, scale)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int, doc_id: str = "doc_id", text: str = "text") -> tuple[list[str], list[int]]:
    """At most ``per_label`` texts of each label 0 and 1, the same ones at every run.

    Rows without text, id or label are not used.
    """
    ids = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    order = F.xxhash64("id")
    chosen = [ids.where(F.col("label") == k).orderBy(order, "id").limit(per_label) for k in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text != ''")
    rows = texts.join(chosen[0].union(chosen[1]), "id").select("id", "label", "text").collect()
    rows.sort(key=lambda r: (str(r[0])[::-1], r[2]))
    return [r[2] for r in rows], [r[1] for r in rows]


def score_quality(docs: DataFrame, model: CompressionModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``score`` of every row: how likely its whole text is good.

    Null texts score as empty ones. Only the text matters, so equal texts score the same.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value.scorer()
        for batch in batches:
            scores = pa.array([of(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return docs.select(doc_id, text).mapInArrow(score, f"doc_id {id_type}, score double")
