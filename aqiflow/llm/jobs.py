"""Jobs that apply the corpus operators to whole tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqiflow.llm.additive_model import quality_scores
from aqiflow.llm.common import table
from aqiflow.llm.decontamination import contamination_report
from aqiflow.llm.hard_negatives import hard_negatives
from aqiflow.llm.html_text import extract_text
from aqiflow.llm.jaccard_join import similar_components
from aqiflow.llm.licenses import license_report
from aqiflow.llm.line_dedup import remove_repeated_passages
from aqiflow.llm.mixing import count_tokens, mix, text_domain
from aqiflow.llm.quality import quality_verdicts
from aqiflow.llm.secrets import secret_report
from aqiflow.llm.spelling import count_words, spelling_variants
from aqiflow.llm.token_files import id_checksums, read_tokens, write_tokens
from aqiflow.llm.toxicity import held_out, toxicity_scores
from aqiflow.session import run_dir

# Wanted shares of the training mix among siblings; sources weigh alike.
MIX_WEIGHTS = {
    "domain": {"prose": 8, "markup": 1, "table": 1},
    "lang": {"en": 5, "de": 2, "fr": 2, "es": 1},
    "source": {},
}


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of benchmark items."""
    return contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that stand earlier in the corpus."""
    return remove_repeated_passages(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix as large as the corpus: scarce kinds appear in up to three epochs, plentiful ones are cut."""
    docs = table(spark, data_dir, "documents").withColumn("domain", text_domain(F.col("text")))
    return mix(docs, MIX_WEIGHTS, count_tokens(F.col("text")), target_share=1.0, max_epochs=3).select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in Parquet files, checked by reading them back."""
    path = run_dir(spark, "token-ids")
    write_tokens(table(spark, data_dir, "documents"), path, tokenizer_path())
    return id_checksums(read_tokens(spark, path))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_report(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaked secrets in every document, scanned through a new ledger."""
    return secret_report(table(spark, data_dir, "documents"), run_dir(spark, "secret-ledger"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a shingle similarity of 0.85 and more."""
    return similar_components(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on."""
    return quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents, each with the frequent word that it probably misspells."""
    return spelling_variants(count_words(table(spark, data_dir, "documents")))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with labels mixed up a little for rows that seven divides."""
    vec_id = F.col("vec_id")
    rows = table(spark, data_dir, "embeddings").withColumn(
        "label", F.when(vec_id % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(rows, vec_id % 100 == 0)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by an additive model, learnt from the labelled ones."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), held_out("doc_id"))
