"""Parquet tables: named inputs, partitioned outputs and retry-safe appends.

Every write either replaces whole partitions (dynamic partition overwrite)
or lands in a partition named after its batch, so a retried task, job or
micro-batch rewrites the same files instead of adding copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote the folder ``path`` got to its end: Spark then leaves a marker there."""
    return path_exists(spark, f"{path}/_SUCCESS")


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it doesn't exist."""
    fs, hpath = hadoop_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds; other partitions stay.

    Rows are first gathered by partition, large ones in several tasks, so a
    partition gets few files however many tasks made its rows.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def append_batch(df: DataFrame, path: str, batch_label: str, *, column: str = "_batch") -> None:
    """Append ``df`` as the partition folder of one batch; writing the same batch again replaces it.

    The folder is written directly, so ``df`` may itself read other
    batches of the same table.  Labels must not look like numbers.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={batch_label}")


def read_batches(spark: SparkSession, path: str, *, column: str = "_batch") -> DataFrame:
    """All rows appended with :func:`append_batch`, without the batch column."""
    return spark.read.parquet(path).drop(column)


def stage(df: DataFrame, work_dir: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table and read it back, cutting its lineage.

    Used before overwriting a table the result was computed from.
    """
    path = f"{work_dir.rstrip('/')}/staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
