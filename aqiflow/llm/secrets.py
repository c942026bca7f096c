"""Finds leaked secrets in texts, scanning every distinct text once per rule version.

Texts are content-addressed by SHA-256.  A ledger, one Parquet table, records
which rules have seen which text and what they found.  A run scans only pairs
of text and rule version that the ledger lacks, appends them, and joins the
findings back to every row that holds the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqiflow.llm.common import ship_package

# Kind, version, pattern, and the least length of its last group (or of the whole match).
# Raise a rule's version when its pattern changes: only that rule then scans old texts again.
RULES = {
    "assign": (1, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                             r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 6),
    "access": (1, re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (1, re.compile(r"[0-9a-f]{24,}"), 24),
    "private_key": (1, re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"), 40),
    "code_host": (1, re.compile(r"gh[opsru]_[A-Za-z0-9]{36}"), 40),
    "chat": (1, re.compile(r"xox[abeprs]-[A-Za-z0-9-]{10,}"), 15),
    "web_token": (1, re.compile(r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", re.A), 30),
    "url_login": (2, re.compile(r"://[^\s/:@]+:[^\s/:@]{3,}@"), 8),
}
BASE_KINDS = ("assign", "access", "hex")
LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<start:int,rank:int,kind:string,end:int>>"


def _current_rules() -> list[str]:
    return [f"{kind}@{version}" for kind, (version, _, _) in RULES.items()]


def find(text: str, kinds: list[str]) -> list[dict]:
    """Spans of each kind, leftmost and non-overlapping within a kind, in code points."""
    found = []
    for rank, kind in enumerate(RULES):
        if kind in kinds:
            _, pattern, least = RULES[kind]
            found += [{"start": m.start(), "rank": rank, "kind": kind, "end": m.end()}
                      for m in pattern.finditer(text) if len(m[m.lastindex or 0]) >= least]
    return sorted(found, key=lambda f: (f["start"], f["rank"]))


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    for b in batches:
        pending = b.column(2).to_pylist()
        findings = [find(text, [r.split("@")[0] for r in rules]) for text, rules in zip(b.column(1).to_pylist(), pending)]
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(findings, pa.list_(kinds))],
                                         names=["blob", "rules", "findings"])


def update_ledger(texts: DataFrame, ledger_path: str, text_column: str = "text") -> None:
    """Scan what the ledger lacks of ``texts`` (every version of every file) and append it.

    One row stands for all copies of a text before any text is moved to a scan.
    """
    spark = texts.sparkSession
    ship_package(spark)
    current = F.array(*map(F.lit, _current_rules()))
    seen = (_read_ledger(spark, ledger_path).groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen")))
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    pending = (texts.select(blob_id(F.col(text_column)).alias("blob"), text)
               .dropDuplicates(["blob"])
               .join(seen, "blob", "left")
               .select("blob", "text", F.array_except(
                   current, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
               .filter(F.size("rules") > 0))
    pending.mapInArrow(_scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)


def with_findings(texts: DataFrame, ledger_path: str, text_column: str = "text") -> DataFrame:
    """Add ``findings``, ordered by start and kind, of the current rules to every row."""
    spark = texts.sparkSession
    current = F.array(*map(F.lit, _current_rules()))
    # A row may hold findings of rules that have changed since; newer rows have those of their successors.
    kinds = F.transform(F.array_intersect("rules", current), lambda r: F.split_part(r, F.lit("@"), F.lit(1)))
    found = (_read_ledger(spark, ledger_path)
             .select("blob", F.filter("findings", lambda f: F.array_contains(kinds, f["kind"])).alias("findings"))
             .filter(F.size("findings") > 0).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings")))
    return (texts.withColumn("_blob", blob_id(F.col(text_column)))
            .join(found.withColumnRenamed("blob", "_blob"), "_blob", "left").drop("_blob")
            .withColumn("findings", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType))))


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_report(docs: DataFrame, ledger_path: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    update_ledger(docs, ledger_path)
    findings = F.col("findings")

    def of(*kinds: str) -> Column:
        return F.filter(findings, lambda f: f["kind"].isin(*kinds))

    return with_findings(docs.select("doc_id", "text"), ledger_path).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(spans_text(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        spans_text(findings).alias("spans"))
