"""Broker message streams.

In production the source is a message broker connector (such as Kafka)
whose rows carry the message ``body`` and broker position.  Landed
message files (Parquet with the same columns) give the same stream through
Spark's file source, read oldest file first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aqiflow.sources.tables import hadoop_path


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as an exact glob."""
    path = path.rstrip("/")
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_messages(spark: SparkSession, path: str, schema: StructType, *,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed broker messages under ``path`` (a folder or one file) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


# Message columns in terms of what the Kafka connector delivers; the message key names the sending device.
KAFKA_COLUMNS = {"partition_id": "partition", "sequence_number": "offset", "enqueued_time": "timestamp",
                 "device_id": "cast(key as string)", "content_type": "cast(null as string)", "body": "value"}


def stream_from_broker(spark: SparkSession, fmt: str, options: dict[str, str],
                       columns: dict[str, str] = KAFKA_COLUMNS) -> DataFrame:
    """Messages from a broker connector; ``columns`` gives each message column as an SQL expression over its rows."""
    raw = spark.readStream.format(fmt).options(**options).load()
    return raw.selectExpr(*[f"{expression} as {name}" for name, expression in columns.items()])
