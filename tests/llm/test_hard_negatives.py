"""Hard negatives against scoring every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqiflow.llm import hard_negatives as hn
from aqiflow.llm.hard_negatives import CellIndex, fit_codebooks, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def expected(rows, is_anchor):
    usable = []
    for r in rows:
        v = r["embedding"]
        if r["label"] is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        usable.append((r["vec_id"], r["label"], [math.floor(x * 256) for x in v]))
    out = set()
    for a, label, x in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), b, other) for b, other, y in usable if b != a)
        for s, p, _ in [t for t in scored if t[2] == label][:5]:
            fits = [t for t in scored if t[2] != label and 30 * -s <= 100 * -t[0] <= 90 * -s][:10]
            out |= {(a, p, i + 1, t[1], -s, -t[0]) for i, t in enumerate(fits)}
    return out


def made_rows():
    """Made-up vectors around three directions, with repeats, ties and unusable rows."""
    rng = np.random.default_rng(5)
    x = np.repeat(np.eye(8)[:3], 60, axis=0) * 0.8 + rng.normal(0, 0.1, (180, 8))
    x[20:40] = x[20]
    x[60:64] = 0
    rows = [(i, v.tolist(), i % 4, 0.5) for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    return rows + [(200, None, 1, 0.0), (201, [nan] * 8, 1, 0.0), (202, [0.1] * 7 + [None], 1, 0.0), (203, [0.1] * 7 + [inf], 1, 0.0),
                   (205, [0.2] * 8, None, 0.0), (210, [0.3] * 8, 77, 0.0), (220, [-0.3] * 8, 1, 0.0)]


@pytest.mark.parametrize("passes", [1, 4])
def test_negatives_equal_brute_force(spark, monkeypatch, passes):
    monkeypatch.setattr(hn, "ANCHORS_PER_PASS", 50 // passes)
    monkeypatch.setattr(hn, "_FIRST_LOOK", 16)
    rows = spark.createDataFrame(made_rows(), SCHEMA)
    twice = rows.union(rows.limit(30))
    got = hard_negatives(twice.repartition(3), F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r) for r in got} == expected(rows.collect(), lambda i: i % 5 == 0)


def test_no_anchors_or_rows(spark):
    rows = spark.createDataFrame(made_rows(), SCHEMA)
    assert hard_negatives(rows, F.lit(False)).collect() == []
    assert hard_negatives(rows.limit(0), F.lit(True)).collect() == []


def test_given_vectors_equal_brute_force(spark, data_root):
    for scale in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet")
        got = {tuple(r) for r in hard_negatives(rows, F.col("vec_id") % 100 == 0).collect()}
        assert got == expected(rows.collect(), lambda i: i % 100 == 0) and got


def test_bounds_hold_and_cells_come_in_order():
    rng = np.random.default_rng(1)
    x, anchors = np.floor(rng.normal(0, 40, (500, 6))), np.floor(rng.normal(0, 40, (3, 6)))
    index = CellIndex(x, np.arange(500), np.zeros(500, int), fit_codebooks(x))
    visits = list(index.cells(anchors))
    assert sum(c.stop - c.start for _, c in visits) == 500
    assert all(a >= b for (a, _), (b, _) in zip(visits, visits[1:]))
    assert all((anchors @ index.x[c].T).max() <= bound for bound, c in visits)
