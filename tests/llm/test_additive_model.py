"""The additive quality model: lookup sums, interactions, held-out accuracy and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from aqiflow.llm.additive_model import PAIR_BINS, fit, quality_scores
from aqiflow.llm.toxicity import held_out


def test_scores_are_sums_of_lookups():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)  # only the pair tells
    model = fit(x[:2000], y[:2000], n_pairs=1)
    assert set(model.pairs) == {(0, 1)}
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    for row, odds in zip(x[:50], model.log_odds(x[:50])):
        at = [int((e < v).sum()) for e, v in zip(model.edges, row)]
        pair = [k * PAIR_BINS // (len(e) + 1) for k, e in zip(at, model.edges)][:2]
        total = model.bias + sum(t[k] for t, k in zip(model.tables, at)) + model.pairs[0, 1][*pair]
        assert abs(total - odds) < 1e-9


def test_one_class_and_no_rows():
    assert fit(np.empty((0, 2)), np.empty(0)).score(np.zeros((1, 2)))[0] == 0.5
    assert fit(np.ones((9, 2)), np.ones(9)).score(np.zeros((1, 2)))[0]  > 0.9


def test_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scores = quality_scores(docs, labels, held_out("doc_id"))
    assert scores.count() == docs.count()
    rows = scores.filter("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted")).collect()
    rates = dict(rows)
    assert rates[1] > 0.99 and rates[0] < 0.05


def test_odd_documents(spark, texts, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    odd = texts([(-1, None), (-2, ""), (-3, "word " * 300_000), (-4, None)]).withColumn("score", F.lit("extra"))
    got = {r.doc_id: r for r in quality_scores(docs.unionByName(odd, allowMissingColumns=True), labels,
                                               held_out("doc_id")).collect()}
    assert len(got) == docs.count() + 4 and all(0 <= r.score <= 1 for r in got.values())
    assert got[-1].score == got[-2].score == got[-4].score and got[-3].predicted == 0
    assert quality_scores(docs.limit(0), labels, held_out("doc_id")).collect() == []
    assert {r.score for r in quality_scores(docs, labels.limit(0), held_out("doc_id")).collect()} == {0.5}
