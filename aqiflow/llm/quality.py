"""Quality rules: text statistics, two fixed limits, and an isolation forest.

The forest isolates documents by random splits on their statistics; a document
that few splits set apart is an anomaly.  Labelled rows decide how anomalous a
document may be, so that nearly all documents labelled good are kept.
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
from aqiflow.llm.hashing import SEPARATORS, mix, word_hashes

WINDOW = 8
_SEPARATORS = SEPARATORS.decode()
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share",
          "top_word_share", "letter_share", "capital_share", "word_line")


def repeated_words(words: np.ndarray) -> int:
    """Words inside any window of eight words that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(windows)]
    _, at, n = np.unique(mix(windows), return_inverse=True, return_counts=True)
    steps = np.zeros(len(words) + 1, np.int64)
    repeats = np.flatnonzero(n[at] > 1)
    steps[repeats] += 1
    steps[repeats + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps)[:-1]))


def text_statistics(text: str | None) -> tuple:
    """COUNTS and SHARES of a text; null and empty texts have zeros throughout."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = word_hashes(data)
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(SHARES)
    word_chars = len(text) - sum(text.count(c) for c in _SEPARATORS)
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in text.split("\n") if line.strip(_SEPARATORS)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    _, times = np.unique(words, return_counts=True)
    size = len(data)
    letters = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals = letters[65:91].sum()
    return (n, word_chars, symbols, dup_lines, repeats,
            float(np.log1p(n)), word_chars / n, symbols / n, dup_lines / len(lines), repeats / n,
            len(times) / n ** 0.8, times.max() / n, (capitals + letters[97:123].sum() + letters[128:].sum()) / size,
            capitals / size, float(np.log(n / len(lines))))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, COUNTS and SHARES of every whole text."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SHARES)
        for b in batches:
            columns = list(zip(*map(text_statistics, b.column(1).to_pylist()))) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(np.array(c), t) for c, t in zip(columns, types)]],
                names=["doc_id", *COUNTS, *SHARES])

    schema = ", ".join(["doc_id long", *[f"{c} long" for c in COUNTS], *[f"{c} double" for c in SHARES]])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)


def _path_length(n: np.ndarray) -> np.ndarray:
    """Mean splits to isolate one of n rows in a random tree."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, (n == 2) * 1.0)


@dataclass
class IsolationForest:
    """Trees as flat arrays: split column and value per inner node, expected depth per leaf."""

    columns: np.ndarray
    values: np.ndarray
    depths: np.ndarray
    sample_size: int

    @classmethod
    def fit(cls, rows: np.ndarray, *, trees: int = 100, sample_size: int = 256, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(sample_size, len(rows))
        height = max(1, int(np.ceil(np.log2(max(size, 2)))))
        columns = np.full((trees, 2 ** height - 1), -1)
        values, depths = np.zeros(columns.shape), np.zeros((trees, 2 ** (height + 1) - 1))
        for t in range(trees):
            nodes = {0: rows[rng.choice(len(rows), size, replace=False)]}
            for node in range(2 ** (height + 1) - 1):
                part = nodes.pop(node, None)
                if part is None:
                    continue
                depth = int(np.log2(node + 1))
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
                open_columns = np.flatnonzero(high > low)
                if depth == height or not len(open_columns):
                    depths[t, node] = depth + _path_length(len(part))
                    continue
                c = rng.choice(open_columns)
                columns[t, node], values[t, node] = c, rng.uniform(low[c], high[c])
                right = part[:, c] > values[t, node]
                nodes[2 * node + 1], nodes[2 * node + 2] = part[~right], part[right]
        return cls(columns, values, depths, size)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly between 0 and 1; about 0.5 and less is ordinary."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for columns, values, depths in zip(self.columns, self.values, self.depths):
            node = np.zeros(len(rows), int)
            going = every
            while len(going):
                at = node[going]
                inner = at < len(columns)
                going, at = going[inner], at[inner]
                inner = columns[at] >= 0
                going, at = going[inner], at[inner]
                node[going] = 2 * at + 1 + (rows[going, columns[at]] > values[at])
            total += depths[node]
        return 2 ** (-total / len(self.columns) / max(float(_path_length(self.sample_size)), 1e-9))


def quality_verdicts(docs: DataFrame, labels: DataFrame, *, fit_rows: int = 20_000) -> DataFrame:
    """Statistics of every document, whether fixed rules fail it, and whether it is kept.

    The forest is fitted on at most ``fit_rows`` documents in the order of a hash
    of their ids.  The limit on its score is the one that best parts documents
    labelled good (quality 1) from those labelled bad (0); without labels of both
    kinds only the fixed rules reject.
    """
    stats = stored(with_statistics(docs), "text-statistics")
    passed = stats.filter(~_fails())
    # Hashes spread evenly, so about twice the wanted rows lie below this one; tasks then order and send only those.
    order = F.xxhash64("doc_id")
    below = int(2 ** 64 * min(1.0, (2 * fit_rows + 1000) / max(passed.count(), 1))) - 2 ** 63 - 1
    sample = passed.filter(order <= below).select("doc_id", *SHARES).orderBy(order).limit(fit_rows).toPandas()
    if sample.empty:
        return _with_verdict(stats.withColumn("anomaly", F.lit(0.0)), 1.0)
    forest = IsolationForest.fit(sample[list(SHARES)].to_numpy())

    def add_anomaly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = np.column_stack([b.column(c).to_numpy() for c in SHARES])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(forest.score(rows))],
                                             names=[*b.schema.names, "anomaly"])

    scored = stats.mapInArrow(add_anomaly, stats.withColumn("anomaly", F.lit(0.0)).schema)
    bins = (scored.filter(~_fails()).join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
            .groupBy(F.ceil(F.col("anomaly") * 200).alias("bin"))  # at most 200 rows reach the driver
            .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).orderBy("bin").toPandas())
    return _with_verdict(scored, _best_limit(bins))


def _best_limit(bins: pd.DataFrame) -> float:
    """The bin edge with the least share of good rows above, thrice, plus share of bad rows below."""
    good, bad = bins.good.to_numpy(float), bins.bad.to_numpy(float)
    if not good.sum() or not bad.sum():
        return 1.0
    wrong = 3 * (1 - good.cumsum() / good.sum()) + bad.cumsum() / bad.sum()
    return float(bins.bin[len(wrong) - 1 - int(np.argmin(wrong[::-1]))]) / 200


def _fails() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _with_verdict(scored: DataFrame, limit: float) -> DataFrame:
    return scored.select("doc_id", *COUNTS, _fails().alias("base_failed"),
                         (~_fails() & (F.col("anomaly") <= limit)).alias("kept"), "anomaly")
