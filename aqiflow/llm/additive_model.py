"""Quality classifier: an additive model of text statistics with pairwise interactions.

Every statistic has a lookup table of what each of its values adds to the
log-odds of a good text, so a score can be read and explained.  The tables are
learnt by boosting: shallow trees on one statistic at a time, in turn, so that
no statistic takes credit for another.  Pairs of statistics that explain much
of what is left get a table each in the same way.  A score is a sum of bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqiflow.llm.common import ship_package
from aqiflow.llm.quality import SHARES, with_statistics

BINS = 32
PAIR_BINS = 8
_PRIOR = 2.0  # each leaf counts as holding this much more evidence for no change


@dataclass
class AdditiveModel:
    """``edges`` cut each column into bins; ``tables`` and ``pairs`` hold what bins add to ``bias``."""

    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, column, side="left") for e, column in zip(self.edges, x.T)]

    def _coarse(self, at: np.ndarray, column: int) -> np.ndarray:
        return at * PAIR_BINS // (len(self.edges[column]) + 1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        at = self.bins(x)
        total = np.full(len(x), self.bias)
        for table, k in zip(self.tables, at):
            total += table[k]
        for (a, b), table in self.pairs.items():
            total += table[self._coarse(at[a], a), self._coarse(at[b], b)]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + _PRIOR)


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """What a tree of a few leaves over ordered bins adds to each; ``slope`` and ``weight`` are sums per bin."""
    cuts = [0, len(slope)]
    s, w = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(weight))
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gains = (_gain(s[at] - s[a], w[at] - w[a]) + _gain(s[b] - s[at], w[b] - w[at]) - _gain(s[b] - s[a], w[b] - w[a]))
                best = max(best, (gains.max(), at[gains.argmax()]), key=lambda g: g[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    steps = [(s[b] - s[a]) / (w[b] - w[a] + _PRIOR) for a, b in zip(cuts, cuts[1:])]
    return np.repeat(steps, np.diff(cuts))


def _cross(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both columns of a grid once: its gain and what it adds to each cell."""
    s, w = (np.pad(g.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for g in (slope, weight))

    def parts(g: np.ndarray) -> list[np.ndarray]:
        a = g[1:-1, 1:-1]
        top, left = g[1:-1, -1:], g[-1:, 1:-1]
        return [a, top - a, left - a, g[-1, -1] - top - left + a]

    quarters = list(zip(parts(s), parts(w)))
    gains = sum(_gain(qs, qw) for qs, qw in quarters) - _gain(s[-1, -1], w[-1, -1])
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    steps = [qs[i, j] / (qw[i, j] + _PRIOR) for qs, qw in quarters]
    added = np.empty(slope.shape)
    added[:i + 1, :j + 1], added[:i + 1, j + 1:], added[i + 1:, :j + 1], added[i + 1:, j + 1:] = steps
    return float(gains[i, j]), added


def fit(x: np.ndarray, y: np.ndarray, *, rounds: int = 200, rate: float = 0.1, n_pairs: int = 6) -> AdditiveModel:
    """Learn from rows of statistics and labels (0 or 1).  With one class only, all scores are that class's share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(c, quantiles)) if len(y) else np.empty(0) for c in x.T],
                          float(np.log(share / (1 - share))))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if y.min(initial=1) == y.max(initial=0):
        return model
    at, odds = model.bins(x), np.full(len(y), model.bias)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for table, k in zip(model.tables, at):
            added = rate * _tree(*sums(k, len(table)))
            table += added
            odds += added[k]
    coarse = [model._coarse(k, c) for c, k in enumerate(at)]
    cells = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a, b in combinations(range(len(at)), 2)}

    def grid(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _cross(*(g.reshape(PAIR_BINS, PAIR_BINS) for g in sums(cells[pair], PAIR_BINS ** 2)))

    chosen = sorted(cells, key=lambda pair: -grid(pair)[0])[:n_pairs]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            added = rate * grid(pair)[1]
            table += added
            odds += added.ravel()[cells[pair]]
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, is_held_out: Column, *, threshold: float = 0.5,
                   fit_rows: int = 20_000) -> DataFrame:
    """doc_id, held_out, score and predicted for every document; null and empty texts have statistics of zero.

    The model is fitted on at most ``fit_rows`` labelled documents that aren't
    held out, in the order of a hash of their ids.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.filter(F.col("quality").isNotNull() & ~is_held_out).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id")).limit(fit_rows))
    known = F.broadcast(chosen)  # at most fit_rows ids
    sample = with_statistics(docs.select("doc_id", "text").join(known.select("doc_id"), "doc_id", "left_semi"))
    rows = sample.join(known, "doc_id").select("quality", *SHARES).toPandas()
    model = fit(rows[list(SHARES)].to_numpy(float), rows.quality.to_numpy(float))

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.column_stack([b.column(c).to_numpy() for c in SHARES])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    return with_statistics(docs).mapInArrow(add_scores, "doc_id long, score double").select(
        "doc_id", is_held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
