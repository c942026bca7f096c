"""The corpus pipeline on a small table: what each stage keeps, checked by plain Python."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aqiflow.llm.common import stored


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """The documents given to the first stage and those that each stage returned."""
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 400").withColumns(
        {"domain": F.lit("own"), "toxic_score": F.lit("own"), "epoch": F.lit("own")})
    out = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = out[name] = stored(stage(spark, docs, data_dir), "stage")
    return out


def test_stages_keep_columns_and_rows(stages):
    frames = list(stages.values())
    for before, after in zip(frames[:-1], frames[1:-1]):
        assert after.columns == before.columns
        assert after.exceptAll(before).isEmpty() and 0.5 * before.count() < after.count() <= before.count()


def test_toxic_documents_go(spark, stages, data_root):
    labels = dict(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "toxic").collect())
    kept = {r.doc_id for r in stages["toxicity"].collect()}
    gone = {r.doc_id for r in stages["documents"].collect()} - kept
    toxic = {d for d, t in labels.items() if t == 1} & (kept | gone)
    assert len(toxic & gone) > 0.6 * len(toxic)
    assert sum(labels.get(d) == 0 for d in gone) <= 2


def test_every_mixed_document_has_its_tokens(stages):
    assert ({r.doc_id for r in stages["token ids"].collect()} == {r.doc_id for r in stages["source mix"].collect()})
    start = 0
    for r in stages["token ids"].orderBy("doc_id").collect():
        assert r.start == start
        start += r.n_tokens
