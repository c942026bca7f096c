"""Toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

A text is described by how large a share each n-gram has in it, so one odd word
in a long text weighs little and abuse weighs alike in short and long texts.
N-grams are runs of bytes of the lower-cased UTF-8 text that may begin or end
at a word's edge but never cross it.  Each is scaled by the logarithm of how
much commoner it is in toxic than in clean texts; a logistic regression learns
the weights on top.  Only n-grams whose share clearly differs are features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqiflow.llm.common import ship_package, stored

LENGTHS = (4, 5, 6, 7)
# ASCII characters other than letters and digits count as a word's edge.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


# Texts count as this many words longer than they are, so that one word alone doesn't decide.
_DAMPING = 20


@dataclass
class ToxicityModel:
    """Sorted n-grams with their weights; ``marks`` tells quickly which n-grams can be features."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.marks = np.zeros(1 << 16, dtype=bool)
        self.marks[_mark(self.grams)] = True

    def shares(self, text: str | None) -> np.ndarray:
        """The share of each of the model's n-grams in a text."""
        grams, n_words = _grams(text)
        found = grams[self.marks[_mark(grams)]]
        at = np.searchsorted(self.grams, found)
        at = at[self.grams[np.minimum(at, len(self.grams) - 1)] == found] if len(self.grams) else at[:0]
        return np.bincount(at, minlength=len(self.grams)) / (n_words + _DAMPING)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty text gets that of one without features."""
        total = self.bias + self.shares(text) @ self.weights
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _mark(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


def _grams(text: str | None) -> tuple[np.ndarray, int]:
    """All n-grams of a text, their bytes packed into 64-bit integers, and its number of words."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace").translate(_WORDS), np.uint8)
    space = data == 32
    edges = np.concatenate(([0], np.cumsum(space)))
    out, packed, data = [], data.astype(np.uint64), data.astype(np.uint64)
    for n in range(2, min(max(LENGTHS), len(data)) + 1):
        packed = packed[:-1] | (data[n - 1:] << np.uint64(8 * n - 8))
        if n in LENGTHS:
            out.append(packed[edges[n - 1:-1] == edges[1:len(packed) + 1]])
    n_words = int(np.count_nonzero(space[:-1] & ~space[1:]))
    return np.concatenate(out) if out else np.empty(0, np.uint64), n_words


def _sum_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per class and n-gram: the texts that hold it, their summed shares and summed squares."""
    for texts in batches:
        for toxic, group in texts.groupby("toxic"):
            grams, shares = [], []
            for text in group.text:
                all_grams, n_words = _grams(text)
                own, n = np.unique(all_grams, return_counts=True)
                grams.append(own)
                shares.append(n / (n_words + _DAMPING))
            grams, at, n = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
            x = np.concatenate(shares)
            yield pd.DataFrame({"gram": grams.view(np.int64), "toxic": int(toxic), "n": n,
                                "x": np.bincount(at, x, len(grams)), "xx": np.bincount(at, x * x, len(grams))})


def labelled_texts(docs: DataFrame, labels: DataFrame, *, max_rows: int = 6000) -> DataFrame:
    """text and toxic (0 or 1) of at most ``max_rows`` labelled documents, in the order of a hash of their ids.

    The rows are chosen from the labels alone, so that documents are read once
    and only these texts are moved.
    """
    chosen = (labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(max_rows))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")


def fit(sample: DataFrame, *, max_features: int = 2000, min_texts: int = 4,
        min_sigma: float = 2.5, smoothing: float = 1e-5, penalty: float = 1e-5, toxic_weight: float = 3.0,
        steps: int = 500) -> ToxicityModel:
    """Learn from the text and toxic (0 or 1) of a bounded sample, see :func:`labelled_texts`.

    At most ``max_features`` n-grams are used, so that the model's size and the memory
    to fit it are bounded.  A toxic text counts ``toxic_weight`` times, as they are
    few and a miss is worse than a false alarm.  With one class only, the model gives that class's share.
    """
    ship_package(sample.sparkSession)
    sample = sample.filter("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n = {toxic: sizes.get(toxic, 0) for toxic in (0, 1)}
    share = (n[1] + 0.5) / (n[0] + n[1] + 1)
    none = ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share))))
    if not n[0] or not n[1]:
        return none

    def of(toxic: int, column: str) -> Column:
        return F.sum(F.when(F.col("toxic") == toxic, F.col(column)).otherwise(0.0)) / n[toxic]

    spread = (F.col("xx1") - F.col("x1") ** 2) / n[1] + (F.col("xx0") - F.col("x0") ** 2) / n[0]
    ratios = (sample.mapInPandas(_sum_shares, "gram long, toxic int, n long, x double, xx double")
              .groupBy("gram").agg(F.sum("n").alias("n"), *[of(t, c).alias(f"{c}{t}") for t in (0, 1) for c in ("x", "xx")])
              .filter(F.col("n") >= min_texts)
              .select("gram", F.log((F.col("x1") + smoothing) / (F.col("x0") + smoothing)).alias("ratio"),
                      (F.abs(F.col("x1") - F.col("x0")) / F.sqrt(spread + 1e-12)).alias("sigma"))
              .filter(F.col("sigma") >= min_sigma)
              .orderBy(F.desc("sigma"), "gram").limit(max_features).toPandas())
    if ratios.empty:
        return none
    grams = ratios.gram.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    scale = ratios.ratio.to_numpy()[order]
    features = ToxicityModel(grams[order], scale, 0.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [features.shares(t).astype(np.float32).tobytes() for t in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), b.column(1)], names=["shares", "toxic"])

    rows = sample.mapInArrow(describe, "shares binary, toxic int").toPandas()
    x = np.stack([np.frombuffer(r, np.float32) for r in rows.shares]) * scale.astype(np.float32)
    unit = float(np.sqrt((x ** 2).sum(axis=1).mean())) or 1.0
    y = rows.toxic.to_numpy(np.float32)
    weights, bias = _logistic(x / unit, y, np.where(y == 1, np.float32(toxic_weight), np.float32(1)), penalty, steps)
    return ToxicityModel(features.grams, weights * scale / unit, bias)


def _logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        v = x.T @ (counts * (x @ v))
        v /= np.linalg.norm(v)
    rate = 1 / (0.25 * float(counts @ (x @ v) ** 2) / len(x) + penalty)
    keep = np.full(x.shape[1], penalty, np.float32)
    keep[-1] = 0
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slope = x.T @ (counts * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y)) / len(x) + keep * ahead
        w, last = ahead - rate * slope, w
        ahead = w + k / (k + 3) * (w - last)
    return w[:-1].astype(float), float(w[-1])


def score(docs: DataFrame, model: ToxicityModel, *, text_column: str = "text", score_column: str = "toxic_score") -> DataFrame:
    """All columns of ``docs`` and ``score_column``, between 0 and 1, in place of a column of that name."""
    docs = docs.drop(score_column)
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_column)
    schema = docs.withColumn(score_column, F.lit(0.0)).schema

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array([model.score(t) for t in b.column(at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*b.columns, scores], names=[*b.schema.names, score_column])

    return docs.mapInArrow(add_scores, schema)


def held_out(doc_id: str) -> Column:
    """Every third document, by a checksum of its id, is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model learnt from the labelled ones that aren't held out."""
    model = fit(labelled_texts(docs, labels.filter(~held_out("doc_id"))))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= threshold).cast("int").alias("predicted"))
