"""Hard negatives: for each anchor and positive, the closest rows of other labels within a window of scores.

Vectors are cut in two halves, and each half belongs to one of a codebook's
centres; a pair of centres is a cell.  An anchor's score with a centre, plus
its length times the centre's radius, bounds that half of all scores in the
cells.  A heap visits cells by the sum of both bounds, highest first, and
stops when no cell left can change any window.

Every task indexes the rows it reads and searches them for a block of anchors;
a few rows for each window are left to be merged.  Where all centres are about
equally far, as for vectors without any structure, few cells can be passed over.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.llm.common import ship_package
from aqiflow.session import run_dir

CENTRES = 16
# Rows on which codebooks are fitted, rows indexed together, anchors searched in one pass and at a time.
SAMPLE_ROWS = 10_000
ROWS_AT_ONCE = 65_536
ANCHORS_PER_PASS = 50_000
ANCHORS_AT_ONCE = 64
# Rows scored before the first look at what is still open; later looks come after twice as many each.
_FIRST_LOOK = 4096


def valid_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``vector``, its components times ``scale`` rounded down.

    Rows with a null in any of them, with a component that isn't finite, or of
    another length than most take no part.  Of rows with the same vec_id, the
    one with the least label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.select("vec_id", "label", "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    length = kept.agg(F.mode(F.size("embedding"), True)).first()[0]
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (kept.filter(F.size("embedding") == F.lit(length))
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)


def fit_codebooks(x: np.ndarray, size: int = CENTRES, rounds: int = 8) -> list[np.ndarray]:
    """Centres of each half of the vectors by Lloyd's method, from evenly spaced rows on."""
    books, cut = [], x.shape[1] // 2
    for half in (x[:, :cut], x[:, cut:]):
        centres = half[np.linspace(0, len(half) - 1, min(size, len(half))).astype(int)]
        for _ in range(rounds):
            own = _nearest(half, centres)
            centres = np.stack([half[own == k].mean(0) if (own == k).any() else c for k, c in enumerate(centres)])
        books.append(centres)
    return books


class CellIndex:
    """Rows in order of their cell, with each centre's radius."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, books: list[np.ndarray]):
        self.books, cut = books, x.shape[1] // 2
        halves = x[:, :cut], x[:, cut:]
        own = [_nearest(h, b) for h, b in zip(halves, books)]
        self.radii = []
        for half, book, k in zip(halves, books, own):
            radius = np.full(len(book), -np.inf)  # a centre without rows bounds nothing
            np.maximum.at(radius, k, np.sqrt(((half - book[k]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = own[0] * len(books[1]) + own[1]
        order = np.lexsort((ids, cell))
        self.x, self.ids, self.labels = x[order], ids[order], labels[order]
        self.ends = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, anchors: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells by the highest score that any of the anchors can have in them, which comes with each."""
        cut, bounds, ranks = anchors.shape[1] // 2, [], []
        for half, book, radius in zip((anchors[:, :cut], anchors[:, cut:]), self.books, self.radii):
            lengths = np.sqrt((half ** 2).sum(1))[:, None]
            bound = np.where(np.isfinite(radius), half @ book.T + lengths * np.where(np.isfinite(radius), radius, 0),
                             -np.inf).max(0)
            ranks.append(np.argsort(-bound, kind="stable"))
            bounds.append(bound[ranks[-1]])
        heap, seen = [(-(bounds[0][0] + bounds[1][0]), 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                return
            cell = ranks[0][i] * len(ranks[1]) + ranks[1][j]
            if self.ends[cell] < self.ends[cell + 1]:
                yield 1e-6 - bound + 1e-12 * abs(bound), slice(self.ends[cell], self.ends[cell + 1])
            for step in ((i + 1, j), (i, j + 1)):
                if step[0] < len(ranks[0]) and step[1] < len(ranks[1]) and step not in seen:
                    seen.add(step)
                    heapq.heappush(heap, (-(bounds[0][step[0]] + bounds[1][step[1]]), *step))


@dataclass
class Windows:
    """Per anchor, score ranges (``low`` and ``high``, one column each) of which the best ``k`` rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int
    same_label: bool

    def part(self, rows: slice) -> Windows:
        return Windows(self.ids[rows], self.labels[rows], self.x[rows], self.low[rows], self.high[rows], self.k,
                       self.same_label)


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """The best ``k`` of each window among rows of (window, score, id): high scores first, then small ids."""
    window, score, ids = np.concatenate(found, axis=1)
    order = np.lexsort((ids, -score, window))
    window = window[order]
    new = np.flatnonzero(np.append(True, window[1:] != window[:-1])) if len(window) else np.empty(0, int)
    rank = np.arange(len(window)) - np.repeat(new, np.diff(np.append(new, len(window))))
    return np.stack((window, score[order], ids[order]))[:, rank < k]


def search(index: CellIndex, want: Windows, found: np.ndarray) -> np.ndarray:
    """``found`` (window, score, id) with what the index adds to it; windows are numbered row by row of ``want.low``.

    Ids must be exact as doubles, as all below 2 ** 53 are.
    """
    n, width = want.low.shape
    floor = want.low.copy().ravel()

    def raise_floor() -> None:
        """A full window only takes what is at least as good as its last row."""
        window, count = np.unique(found[0].astype(int), return_counts=True)
        last = np.cumsum(count) - 1
        full = count == want.k
        floor[window[full]] = np.maximum(floor[window[full]], found[1][last[full]])

    raise_floor()
    waiting, n_waiting, look = [], 0, _FIRST_LOOK
    cells = index.cells(want.x)
    while True:
        bound, cell = next(cells, (-np.inf, None))
        # Windows that are empty by their bounds never hold the search up.
        open_from = np.min(floor[want.high.ravel() >= want.low.ravel()], initial=np.inf)
        ended = cell is None or bound < open_from
        if not ended:
            waiting.append(cell)
            n_waiting += cell.stop - cell.start
        if waiting and (ended or n_waiting >= look):
            rows = np.concatenate([np.arange(c.start, c.stop) for c in waiting])
            scores = want.x @ index.x[rows].T
            allowed = (want.labels[:, None] == index.labels[rows]) == want.same_label
            allowed &= want.ids[:, None] != index.ids[rows]
            more = [found]
            for w in range(width):
                at, row = np.nonzero(allowed & (scores >= floor[w::width, None]) & (scores <= want.high[:, w, None]))
                more.append(np.stack((at * width + w, scores[at, row], index.ids[rows[row]])))
            found = _best(more, want.k)
            raise_floor()
            waiting, n_waiting, look = [], 0, 2 * look
        if ended:
            return found


def _search_rows(rows: DataFrame, want: Windows, books: list[np.ndarray]) -> DataFrame:
    """anchor_id, window, id and score: per task that reads ``rows``, its best of every window."""
    shared = rows.sparkSession.sparkContext.broadcast((want, books))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        want, books = shared.value
        # Anchors of one cell are searched together, so that they agree on which cells are worth a visit.
        cut = want.x.shape[1] // 2
        order = np.lexsort((_nearest(want.x[:, cut:], books[1]), _nearest(want.x[:, :cut], books[0])))
        groups = [want.part(order[i:i + ANCHORS_AT_ONCE]) for i in range(0, len(order), ANCHORS_AT_ONCE)]
        found = [np.empty((3, 0)) for _ in groups]
        waiting, n_waiting = [], 0

        def add() -> None:
            t = pa.Table.from_batches(waiting).combine_chunks()
            index = CellIndex(_matrix(t.column("vector").combine_chunks()), t.column("vec_id").to_numpy(),
                              t.column("label").to_numpy(), books)
            found[:] = [search(index, group, old) for group, old in zip(groups, found)]

        for b in batches:
            waiting.append(b)
            n_waiting += b.num_rows
            if n_waiting >= ROWS_AT_ONCE:
                add()
                waiting, n_waiting = [], 0
        if n_waiting:
            add()
        for group, (window, score, ids) in zip(groups, found):
            at, w = np.divmod(window.astype(np.int64), group.low.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(group.ids[at]), pa.array(w), pa.array(ids.astype(np.int64)),
                                              pa.array(score)], names=["anchor_id", "window", "id", "score"])

    return rows.mapInArrow(find, "anchor_id long, window long, id long, score double")


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each window over all tasks, numbered from 1."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Per anchor and positive, the best ``negatives`` rows of other labels within ``window`` percent of the positive's score.

    ``rows`` has vec_id, embedding and label; see :func:`valid_vectors` for which take part.
    ``is_anchor`` tells the anchors from vec_id.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  A score is the inner product
    of two vectors; ties go to the smaller vec_id.  Anchors are searched in passes
    of a bounded size, each over all rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    path = run_dir(spark, "hard-negatives")
    valid_vectors(rows, scale).write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = vectors.filter(is_anchor)
    n_passes = -(-anchors.count() // ANCHORS_PER_PASS)
    if not n_passes:
        return spark.createDataFrame([], schema)
    sample = vectors.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow()
    books = fit_codebooks(_matrix(sample.column("vector").combine_chunks()))
    for i in range(n_passes):
        block = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_passes)) == i).toArrow()
        ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
        x = _matrix(block.column("vector").combine_chunks())
        everything = np.full((len(ids), 1), np.inf)
        want = Windows(ids, labels, x, -everything, everything, positives, True)
        best = _merged(_search_rows(vectors, want, books), positives)
        best.write.parquet(f"{path}/positives/{i}")
        best = spark.read.parquet(f"{path}/positives/{i}")
        known: pd.DataFrame = best.toPandas()
        # A row per anchor and a column per positive; where there is none, no score fits.
        score = np.full((len(ids), positives), np.nan)
        order = np.argsort(ids)
        score[order[np.searchsorted(ids[order], known.anchor_id)], known["rank"] - 1] = known.score
        low = np.where(np.isnan(score), np.inf, np.ceil(window[0] * score / 100))
        high = np.where(np.isnan(score), -np.inf, np.floor(window[1] * score / 100))
        found = _merged(_search_rows(vectors, Windows(ids, labels, x, low, high, negatives, False), books), negatives)
        pairs = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        (found.join(pairs, ["anchor_id", "window"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                 F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score"))
         .write.parquet(f"{path}/negatives/{i}"))
    return spark.read.schema(schema).parquet(f"{path}/negatives/*")
