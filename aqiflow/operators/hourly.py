"""Station-hour rollups, lookback peaks and sub-indices.

Readings are first reduced to one row per station and hour with a
partially aggregated hash aggregate (map-side combine), so a station that
sends a third of all messages still contributes only one row per hour.
Windows then run over those compact station-hour rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.functions.scales import DEFAULT_SCALES, subindex
from aqiflow.functions.timecols import floor_hour, hour_bucket, hour_index, hours, ts_literal

# Hours before the current one that a report looks back over.
LOOKBACK_HOURS = 10
# Hours in a true trailing peak.
TRAILING_HOURS = 8

INDEX_COLUMNS = ["sensor_id", "measure_window_end", "measure_window_start_1hr",
                 "measure_window_start_8hr", "max_no2", "max_so2", "max_co", "max_o3",
                 "temp_avg", "humidity_avg", "max_co_8hrs", "max_o3_8hrs",
                 "no2_aqi", "so2_aqi", "co_aqi", "o3_aqi"]


def hourly_rollup(readings: DataFrame, *, with_off_hour_peaks: bool = False) -> DataFrame:
    """One row per station (null is a station) and hour: pollutant maxima, mean temperature and humidity.

    ``with_off_hour_peaks`` adds CO and O3 maxima that leave out readings
    exactly on the hour, for lookbacks whose start is exclusive.
    """
    hour = hour_bucket(F.col("date_time"))
    aggs = [
        F.max("data_no2").alias("max_no2"),
        F.max("data_so2").alias("max_so2"),
        F.max("data_co").alias("max_co"),
        F.max("data_o3").alias("max_o3"),
        F.avg("temp").alias("temp_avg"),
        F.avg("humidity").alias("humidity_avg"),
    ]
    if with_off_hour_peaks:
        off_hour = F.col("date_time") != F.col("hour_start")
        aggs += [F.max(F.when(off_hour, F.col("data_co"))).alias("max_co_off_hour"),
                 F.max(F.when(off_hour, F.col("data_o3"))).alias("max_o3_off_hour")]
    return (readings.withColumn("hour_start", hour)
            .groupBy("sensor_id", "hour_start")
            .agg(*aggs))


def window_labels(window_end: Column) -> list[Column]:
    """Report labels: the hour itself, and its starts one and eight hours earlier."""
    return [window_end.alias("measure_window_end"),
            (window_end - hours(1)).alias("measure_window_start_1hr"),
            (window_end - hours(8)).alias("measure_window_start_8hr")]


def score_columns(scales=None) -> list[Column]:
    """Four sub-indices as float: NO2 and SO2 on the hour's maxima, CO and O3 on the peaks."""
    s = DEFAULT_SCALES if scales is None else scales
    return [subindex(F.col("max_no2"), s["NO2"]).cast("float").alias("no2_aqi"),
            subindex(F.col("max_so2"), s["SO2"]).cast("float").alias("so2_aqi"),
            subindex(F.col("max_co_8hrs"), s["CO"]).cast("float").alias("co_aqi"),
            subindex(F.col("max_o3_8hrs"), s["O3"]).cast("float").alias("o3_aqi")]


def _index_select(df: DataFrame, scales=None, extra=()) -> DataFrame:
    return df.select(
        "sensor_id", *window_labels(F.col("hour_start")),
        "max_no2", "max_so2", "max_co", "max_o3", "temp_avg", "humidity_avg",
        "max_co_8hrs", "max_o3_8hrs", *score_columns(scales), *extra)


def lookback_bounds(as_of: dt.datetime, lookback_hours: int = LOOKBACK_HOURS):
    """(current hour, exclusive cutoff) of a report at ``as_of``."""
    h0 = floor_hour(as_of)
    return h0, h0 - dt.timedelta(hours=lookback_hours)


def lookback_readings(readings: DataFrame, as_of: dt.datetime,
                      lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Readings with ``cutoff < date_time <= as_of``; both bounds are literals pushed to the scan."""
    _, cutoff = lookback_bounds(as_of, lookback_hours)
    return readings.filter((F.col("date_time") > ts_literal(cutoff))
                           & (F.col("date_time") <= ts_literal(as_of)))


def station_hour_index(readings: DataFrame, as_of: dt.datetime, *,
                       lookback_hours: int = LOOKBACK_HOURS, scales=None) -> DataFrame:
    """Per station and hour of the lookback before ``as_of``: maxima, means, peaks and sub-indices.

    The CO and O3 peaks span every hour the lookback read (up to 11, later
    hours included), as the hourly report scores them.
    """
    hourly = hourly_rollup(lookback_readings(readings, as_of, lookback_hours))
    station = Window.partitionBy("sensor_id")
    peaks = hourly.select(
        "*",
        F.max("max_co").over(station).alias("max_co_8hrs"),
        F.max("max_o3").over(station).alias("max_o3_8hrs"))
    return _index_select(peaks, scales)


def _with_peaks(hourly: DataFrame, mode: str, span_hours: int) -> DataFrame:
    """Attach CO and O3 peaks to station-hour rows.

    ``lookback``: hours H-span < t < H+1h, i.e. whole hours H-span+1..H plus
    hour H-span without its on-the-hour readings (``hourly`` must carry the
    off-hour maxima).  ``trailing``: whole hours H-span+1..H.
    """
    ordered = Window.partitionBy("sensor_id").orderBy("hour_idx")
    recent = ordered.rangeBetween(-(span_hours - 1), 0)
    rows = hourly.withColumn("hour_idx", hour_index(F.col("hour_start")))
    if mode == "trailing":
        co = F.max("max_co").over(recent)
        o3 = F.max("max_o3").over(recent)
    elif mode == "lookback":
        oldest = ordered.rangeBetween(-span_hours, -span_hours)
        co = F.greatest(F.max("max_co").over(recent), F.max("max_co_off_hour").over(oldest))
        o3 = F.greatest(F.max("max_o3").over(recent), F.max("max_o3_off_hour").over(oldest))
    else:
        raise ValueError(f"unknown peak mode {mode!r}")
    return rows.select("*", co.alias("max_co_8hrs"), o3.alias("max_o3_8hrs"))


def station_hour_table(readings: DataFrame, *, peak: str = "lookback", peak_hours: int | None = None,
                       scales=None) -> DataFrame:
    """Index rows for every station-hour of ``readings`` in one pass.

    ``peak="lookback"`` (default) gives hour H the peaks a report at the end
    of H would see: readings in (H - 10h, H + 1h).  ``peak="trailing"``
    gives true trailing peaks over hours H-7..H.  Later hours never count.
    """
    if peak_hours is None:
        peak_hours = LOOKBACK_HOURS if peak == "lookback" else TRAILING_HOURS
    hourly = hourly_rollup(readings, with_off_hour_peaks=(peak == "lookback"))
    return _index_select(_with_peaks(hourly, peak, peak_hours), scales)
