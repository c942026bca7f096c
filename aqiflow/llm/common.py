"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import aqiflow
from aqiflow.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's real size when it picks join strategies.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the like of it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mark_likely(df: DataFrame, column: str, keys: DataFrame, mark: str, bits: int = 24) -> DataFrame:
    """Add the boolean ``mark``: true where ``column`` is among the ``keys``, a table of one column, and for few other rows.

    All keys share a bitmap of 2**bits bits, so its size is bounded however many
    there are, and long rows needn't move to find out that they have no partner.
    """
    def place(value):
        return F.pmod(F.xxhash64(value), F.lit(1 << bits))

    block, bitmap = free_name(df, "_block"), free_name(df, "_bitmap")
    own, other = place(F.col(keys.columns[0])), place(F.col(column).cast(keys.schema[0].dataType))
    bitmaps = keys.groupBy(F.floor(own / 64).alias(block)).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (own % 64).cast("int"))).alias(bitmap))
    return (df.withColumn(block, F.floor(other / 64)).join(F.broadcast(bitmaps), block, "left")
            .withColumn(mark, F.coalesce(F.bit_get(bitmap, (other % 64).cast("int")) == 1, F.lit(False)))
            .drop(block, bitmap))


@lru_cache
def _package_archive() -> str:
    root = Path(aqiflow.__file__).parent
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='aqiflow-code-')}/aqiflow", "zip",
                               root.parent, root.name)


_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, once per application.

    Spark copies the archive to every executor, also to later ones.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped_to:
        context.addPyFile(_package_archive())
        _shipped_to.add(context.applicationId)
