"""SQL databases over JDBC: parallel history scans and retry-safe appends.

The stored readings and report tables live in a SQL database in
production.  Scans split on the reading time so a long history is read by
many tasks, and the lookback filter is pushed into the database query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqiflow.functions.timecols import TS_TEXT_FORMAT


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str], *,
              partition_column: str | None = None, lower: dt.datetime | None = None,
              upper: dt.datetime | None = None, num_partitions: int = 1) -> DataFrame:
    """Read a table; with ``partition_column`` and bounds, in ``num_partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower.strftime(TS_TEXT_FORMAT))
                  .option("upperBound", upper.strftime(TS_TEXT_FORMAT))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a table (at least once: a retried job can repeat rows)."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def jdbc_append_missing(spark: SparkSession, df: DataFrame, url: str, table: str,
                        properties: dict[str, str], keys: list[str]) -> None:
    """Append only rows whose ``keys`` the table does not hold yet, so a retry adds nothing.

    The existing keys are read with the key range of ``df`` pushed into the
    database query.
    """
    existing = spark.read.jdbc(url, table, properties=properties).select(*keys)
    bounds = df.agg(*[F.min(k).alias(f"lo_{k}") for k in keys],
                    *[F.max(k).alias(f"hi_{k}") for k in keys]).first()
    for k in keys:
        existing = existing.filter(F.col(k).between(bounds[f"lo_{k}"], bounds[f"hi_{k}"]))
    missing = df.dropDuplicates(keys).join(existing, on=keys, how="left_anti")
    jdbc_append(missing, url, table, properties)
