"""Streaming ingest, replay removal and retry-safe appends of readings."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqiflow.functions.timecols import parse_ts_text, ts_literal, ts_text
from aqiflow.operators.ingest import POSITION_COLUMNS
from aqiflow.sources.tables import path_exists


def start_file_sink(df: DataFrame, path: str, checkpoint: str, *, partition_by=(),
                    available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files with Spark's exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def unseen_positions(rows: DataFrame, stored: DataFrame, time: str) -> DataFrame:
    """``rows`` (one per broker position) whose position ``stored`` lacks.

    A replay repeats a message with its original time, so only the days that
    the rows fall on are looked up; Parquet statistics prune the others.
    """
    days = [parse_ts_text(r["day"]) for r in
            rows.select(ts_text(F.date_trunc("day", time)).alias("day")).distinct().collect()]
    if not days:
        return rows
    on_days = reduce(or_, [(F.col(time) >= ts_literal(d)) & (F.col(time) < ts_literal(d + dt.timedelta(days=1)))
                           for d in days])
    return rows.join(stored.filter(on_days).select(*POSITION_COLUMNS), on=POSITION_COLUMNS, how="left_anti")


def missing_rows_writer(spark: SparkSession, target: str, time: str):
    """``foreachBatch`` function appending only rows whose broker position the table lacks.

    Works for raw messages and for readings that carry their position, in any
    arrival order.  ``target`` may already hold rows, also some without a
    position; they stay as they are.  What a failed batch managed to append
    counts as stored when it is retried, so nothing is lost or repeated.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.dropDuplicates(POSITION_COLUMNS).persist()
        try:
            new = rows
            if path_exists(spark, target):
                new = unseen_positions(rows, spark.read.schema(df.schema).parquet(target), time)
            new.write.mode("append").parquet(target)
        finally:
            rows.unpersist()
    return write
