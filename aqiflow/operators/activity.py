"""Station activity: last-seen times per hour, per station and network-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqiflow.functions.timecols import hour_bucket
from aqiflow.session import run_dir
from aqiflow.sources.tables import stage

ACTIVITY_SCHEMA = ("window_start timestamp, window_end timestamp, sensor_id string, max_date_time timestamp, "
                   "max_timestamp_trunc timestamp")


def station_activity(readings: DataFrame, window: str = "1 hour") -> DataFrame:
    """Latest reading per station (null is a station) and tumbling window.

    Works on streams as well; there the window bounds the state a watermark releases.
    """
    return (readings
            .groupBy(F.window("date_time", window).alias("window"), "sensor_id")
            .agg(F.max("date_time").alias("max_date_time"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "sensor_id", "max_date_time",
                    hour_bucket(F.col("max_date_time")).alias("max_timestamp_trunc")))


def station_last_seen(readings: DataFrame) -> DataFrame:
    """Latest reading time of every station and its hour."""
    return (readings.groupBy("sensor_id")
            .agg(F.max("date_time").alias("max_timestamp"))
            .withColumn("max_timestamp_trunc", hour_bucket(F.col("max_timestamp"))))


def network_last_seen(readings: DataFrame) -> DataFrame:
    """Latest reading time over all stations and its hour: one row."""
    return (readings.agg(F.max("date_time").alias("max_timestamp"))
            .withColumn("max_timestamp_trunc", hour_bucket(F.col("max_timestamp"))))


def latest_reading(readings: DataFrame) -> DataFrame:
    """Newest row of every station; ties on time go to the smallest fingerprint.

    Two phases, both partially aggregated: a hash aggregate finds each
    station's latest time (two columns read); rows at that time are kept
    by a join against that per-station table, stored first so that Spark
    knows its size, and only those few candidates go through the ordered min over
    (fingerprint, rest of the row).  No phase sorts or gathers all of a
    station's rows.
    """
    latest = (readings.groupBy("sensor_id").agg(F.max("date_time").alias("_latest"))
              .withColumnRenamed("sensor_id", "_sid"))
    latest = stage(latest, run_dir(readings.sparkSession, "latest"))
    candidates = readings.join(
        latest,
        F.col("sensor_id").eqNullSafe(F.col("_sid")) & (F.col("date_time") == F.col("_latest")),
    ).select(*readings.columns)
    rest = [c for c in readings.columns if c not in ("sensor_id", "entry_uid")]
    first = F.struct(F.col("entry_uid"), *[F.col(c) for c in rest])
    picked = candidates.groupBy("sensor_id").agg(F.min(first).alias("row"))
    return picked.select("sensor_id", *[F.col(f"row.{c}").alias(c) for c in readings.columns
                                        if c != "sensor_id"]).select(*readings.columns)
