"""Token ids of a corpus in Parquet, in ascending document order.

One row per document: its id, token count, offset and the ids as a list.
Small vocabularies make dictionary pages the densest form of the ids; counts
and offsets are delta-encoded.  Short pages with page indexes let a reader
fetch a few documents, or only counts and offsets, without the other tokens.

The ids' order is global: files hold ascending, disjoint ranges of documents,
``part`` numbers them, and ``part_start`` counts the tokens before a document
within its file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqiflow.llm.common import ship_package, stored
from aqiflow.llm.tokenization import WordEncoder

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
_BATCH = 1000


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, id_column: str = "doc_id",
                 text_column: str = "text", end_id: int = 1, row_group_bytes: int = 64 << 20,
                 page_bytes: int = 256 << 10, page_rows: int = 1000) -> None:
    """Encode every whole text and write the ids, each document closed by ``end_id``.

    Null texts count as empty: they hold ``end_id`` alone.  Documents with equal
    ids stand in the order of their texts.  An empty table writes no rows.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                ids = [x + end for x in _encoder(tokenizer_file).encode(batch.column(1).to_pylist())]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                                  pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(start + offsets[:-1]), pa.array(sizes), tokens],
                    names=["doc_id", "part", "part_start", "n_tokens", "tokens"])
                start += int(offsets[-1])

    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows; filters on ``doc_id`` skip row groups and pages."""
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``: the number of tokens of all documents before a row's own.

    Only one row per file meets in a single task; documents are not moved.
    """
    sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = stored(sizes.select("part", F.coalesce(before, F.lit(0)).alias("first")), "file-starts")
    return tokens.join(firsts, "part").withColumn("start", F.col("first") + F.col("part_start")).drop("first")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32: checksums of the stored ids as 32-bit little-endian integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(3)
            offsets = ids.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            crcs = [zlib.crc32(data[4 * a:4 * z]) for a, z in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(crcs, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return with_starts(tokens).select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
