"""Every operator on empty tables, and on documents whose extra columns have its own names."""

import pytest
from pyspark.sql import functions as F

from aqiflow.llm import (decontamination, html_text, jaccard_join, licenses, line_dedup, mixing, quality, secrets, spelling,
                         token_files, toxicity)
from aqiflow.llm.jobs import tokenizer_path
from aqiflow.session import run_dir

CLASHING = ["gone", "epoch", "epochs", "cut", "n_tokens", "toxic_score", "removed_chunks", "words", "token", "doc", "n", "domain",
            "component_id", "n_words", "blob", "findings", "score", "labels", "row", "pos", "term", "found", "candidates"]
ITEMS = [(1, "one two three")]


def tokens_of(docs):
    path = run_dir(docs.sparkSession, "tokens")
    token_files.write_tokens(docs, path, tokenizer_path())
    return token_files.id_checksums(token_files.read_tokens(docs.sparkSession, path))


def operators(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    labels = spark.createDataFrame([(1, 0, 1), (2, 1, 0)], "doc_id long, toxic int, quality int")
    return {
        "contamination": lambda d: decontamination.contamination_report(d, items),
        "repeats": line_dedup.remove_repeated_passages,
        "mix": lambda d: mixing.mix(d, {"lang": {}}, F.length("text"), target_share=1.0),
        "tokens": tokens_of,
        "licenses": licenses.license_report,
        "toxicity": lambda d: toxicity.toxicity_scores(d, labels),
        "toxic": lambda d: toxicity.score(d, toxicity.fit(toxicity.labelled_texts(d, labels))),
        "secrets": lambda d: secrets.secret_report(d, run_dir(spark, "ledger")),
        "similar": jaccard_join.similar_components,
        "quality": lambda d: quality.quality_verdicts(d, labels),
    }


@pytest.mark.parametrize("name", ["contamination", "repeats", "mix", "tokens", "licenses", "toxicity", "toxic", "secrets",
                                  "similar", "quality"])
def test_extra_columns_and_no_rows(spark, texts, name):
    run = operators(spark)[name]
    rows = [(1, "one two three four", "en"), (2, "MIT License token=abcdefgh", None), (3, None, "en")]
    docs = texts(rows, "doc_id long, text string, lang string")
    extra = docs.withColumns({c: F.lit("kept") for c in CLASHING})
    plain = run(docs)
    got, own = run(extra), plain.columns

    def order(df):
        return sorted(map(str, df.select(*own).collect()))

    assert order(got) == order(plain)
    others = [c for c in got.columns if c not in own]
    assert all(set(r) <= {"kept"} for r in got.select(*others).collect())
    assert run(extra.limit(0)).collect() == []


def test_no_pages_or_words(texts):
    assert html_text.extract_text(texts([], "page_id long, url string, html string")).collect() == []
    assert spelling.spelling_variants(spelling.count_words(texts([]))).collect() == []
