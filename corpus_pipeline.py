"""Turns raw documents into token files for training: filter, deduplicate, decontaminate, mix, encode.

Every stage is a function of (spark, docs, data_dir) and gets what its
predecessor kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqiflow.llm.common import free_name, stored, table
from aqiflow.llm.decontamination import contamination_report
from aqiflow.llm.jaccard_join import similar_components
from aqiflow.llm.jobs import MIX_WEIGHTS, tokenizer_path
from aqiflow.llm.mixing import count_tokens, mix, text_domain
from aqiflow.llm.token_files import id_checksums, read_tokens, write_tokens
from aqiflow.llm.toxicity import fit, held_out, labelled_texts, score
from aqiflow.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Drop documents that a classifier learnt from the labelled ones takes for toxic."""
    model = fit(labelled_texts(docs, table(spark, data_dir, "labels").filter(~held_out("doc_id"))))
    own = free_name(docs, "toxic_score")
    return score(docs, model, score_column=own).filter(F.col(own) < threshold).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group with five-word shingle similarity of 0.8 or more."""
    kept = similar_components(docs, size=5, percent=80).filter("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    report = contamination_report(docs, table(spark, data_dir, "benchmark"))
    return docs.join(report.filter("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut plentiful domains, languages and sources back towards the wanted mix, to 0.9 of the tokens."""
    packed = docs.select("doc_id", "text", "lang", "source", text_domain(F.col("text")).alias("domain"),
                         F.struct(*docs.columns).alias("row"))
    return mix(packed, MIX_WEIGHTS, count_tokens(F.col("text")), target_share=0.9).select("row.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids and return each one's place and checksum in the files."""
    path = run_dir(spark, "corpus-token-ids")
    write_tokens(docs, path, tokenizer_path())
    return id_checksums(read_tokens(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next starts."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
