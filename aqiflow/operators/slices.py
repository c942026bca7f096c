"""Mergeable aggregates of readings: what every hourly report needs, without the readings themselves.

A slice holds a station's maxima, sums and counts within one hour and one
report interval.  Slices of different readings merge into slices of all of
them, so a stream can keep them up to date without reading anything twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqiflow.functions.timecols import hour_bucket, ts_literal

SLICE_KEYS = ["sensor_id", "hour_start", "trigger"]
_MAXIMA = ["max_no2", "max_so2", "max_co", "max_o3", "max_co_off_hour", "max_o3_off_hour"]
_SUMS = ["sum_temp", "sum_humidity", "n_temp", "n_humidity"]
SLICE_SCHEMA = ("sensor_id string, hour_start timestamp, trigger long, "
                + ", ".join(f"{c} float" for c in _MAXIMA) + ", sum_temp double, sum_humidity double, "
                "n_temp long, n_humidity long")


def slice_aggregates() -> list[Column]:
    """Maxima, sums and counts of readings grouped within an hour.

    The ``off_hour`` maxima leave out readings exactly on the hour, for
    lookbacks whose start is exclusive.
    """
    off_hour = F.col("date_time") != hour_bucket(F.col("date_time"))
    return [F.max("data_no2").alias("max_no2"), F.max("data_so2").alias("max_so2"),
            F.max("data_co").alias("max_co"), F.max("data_o3").alias("max_o3"),
            F.max(F.when(off_hour, F.col("data_co"))).alias("max_co_off_hour"),
            F.max(F.when(off_hour, F.col("data_o3"))).alias("max_o3_off_hour"),
            F.sum(F.col("temp").cast("double")).alias("sum_temp"),
            F.sum(F.col("humidity").cast("double")).alias("sum_humidity"),
            F.count("temp").alias("n_temp"), F.count("humidity").alias("n_humidity")]


def trigger_slices(readings: DataFrame, first: dt.datetime, every_minutes: int) -> DataFrame:
    """Readings reduced per station, hour and report: report ``trigger`` comes ``trigger`` intervals after ``first``.

    A reading belongs to the first report at or after it.
    """
    since = F.unix_micros("date_time") - F.unix_micros(ts_literal(first))
    return (readings.withColumns({"hour_start": hour_bucket(F.col("date_time")),
                                  "trigger": F.ceil(since / F.lit(every_minutes * 60_000_000.0)).cast("long")})
            .groupBy(*SLICE_KEYS).agg(*slice_aggregates()))


def merge_slices(slices: DataFrame, keys: list[str] = SLICE_KEYS, flags: list[str] = ()) -> DataFrame:
    """One row per ``keys`` from all slices that share them; a flag holds if any of them has it."""
    return slices.groupBy(*keys).agg(*[F.max(c).alias(c) for c in [*_MAXIMA, *flags]],
                                     *[F.sum(c).alias(c) for c in _SUMS])


def without_measures(slices: DataFrame) -> DataFrame:
    """Slices that only tell that a station sent something."""
    empty = {c: F.lit(None).cast(slices.schema[c].dataType) for c in _MAXIMA + _SUMS}
    return slices.withColumns(empty)


def hour_means() -> list[Column]:
    return [F.try_divide(F.col("sum_temp"), F.col("n_temp")).alias("temp_avg"),
            F.try_divide(F.col("sum_humidity"), F.col("n_humidity")).alias("humidity_avg")]
