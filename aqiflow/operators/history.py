"""Care of the stored readings: repair, refill of lost hours, outages and delivery delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.functions.payload import SENSOR_PAYLOAD_SCHEMA, decode_body
from aqiflow.functions.timecols import hour_bucket, parse_device_time, ts_literal
from aqiflow.operators.ingest import MEASURE_KEYS, POSITION_COLUMNS, READING_COLUMNS, ingest_readings

# Silence longer than this is an outage: the interval between two reports.
OUTAGE_MINUTES = 50


def station_name(sensor_id: Column) -> Column:
    """One spelling per station: no outer spaces, lower case."""
    return F.lower(F.trim(sensor_id))


def repair_readings(readings: DataFrame) -> DataFrame:
    """Distinct stored rows with one spelling per station, and how often each was stored.

    Adds ``stored_id`` (the id as stored), ``stored`` (its number of rows) and
    ``kept``: true for one row of those that are equal after the repair, false
    for the others and for rows of unparseable messages (no station, all
    measures 0).  Rows are counted before the window, so a row repeated a
    million times reaches it once.
    """
    unparseable = F.col("sensor_id").isNull()
    for name in MEASURE_KEYS:
        unparseable &= F.col(name) == 0
    counted = (readings.select(F.col("sensor_id").alias("stored_id"), station_name(F.col("sensor_id")).alias("sensor_id"),
                               *[c for c in READING_COLUMNS if c != "sensor_id"])
               .groupBy(*READING_COLUMNS, "stored_id").agg(F.count(F.lit(1)).alias("stored")))
    same_row = Window.partitionBy(*READING_COLUMNS).orderBy("stored_id")
    return (counted.withColumn("kept", (F.row_number().over(same_row) == 1) & ~F.coalesce(unparseable, F.lit(False)))
            .select(*READING_COLUMNS, "stored_id", "stored", "kept"))


def lost_readings(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings of the messages' station-hours for which ``stored`` has no row at all.

    Stations are compared by :func:`station_name`; all messages without a
    station count as one.  Broker replays count once.
    """
    def key(df: DataFrame) -> DataFrame:
        # The flag keeps a missing station apart from every name, so plain equality serves.
        return df.select("*", F.coalesce(station_name(F.col("sensor_id")), F.lit("")).alias("_station"),
                         F.col("sensor_id").isNull().alias("_unnamed"), hour_bucket(F.col("date_time")).alias("_hour"))

    keys = ["_station", "_unnamed", "_hour"]
    readings = ingest_readings(messages, keep_position=True).dropDuplicates(POSITION_COLUMNS)
    return key(readings).join(key(stored).select(*keys).distinct(), keys, "left_anti").select(*READING_COLUMNS)


def station_outages(readings: DataFrame, until: dt.datetime, minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Periods longer than ``minutes`` without a reading, per station; open ones run to ``until``.

    Readings are first reduced to the first and last of each slot of
    ``minutes``.  No outage fits inside a slot, so the gaps between slots are
    all there are.
    """
    slot = F.floor(F.unix_micros("date_time") / F.lit(minutes * 60_000_000))
    slots = (readings.filter(F.col("sensor_id").isNotNull())
             .groupBy(station_name(F.col("sensor_id")).alias("sensor_id"), slot.alias("slot"))
             .agg(F.min("date_time").alias("first"), F.max("date_time").alias("silent_from")))
    gaps = slots.withColumn("back_at", F.lead("first").over(Window.partitionBy("sensor_id").orderBy("slot")))
    silent = F.unix_micros(F.coalesce("back_at", ts_literal(until))) - F.unix_micros("silent_from")
    return (gaps.filter(silent > minutes * 60_000_000)
            .select("sensor_id", "silent_from", "back_at", (silent / F.lit(3_600_000_000)).alias("hours_silent")))


def delivery_delays(messages: DataFrame) -> DataFrame:
    """Per device, how long after the device's own time stamp its messages reached the broker.

    Broker replays count once.  Medians and 99th percentiles are delays that
    occur: the smallest that so many of the device's messages don't exceed.
    Equal delays are counted together before a device's delays are ordered.
    """
    sent = parse_device_time(decode_body(F.col("body"), SENSOR_PAYLOAD_SCHEMA)["TIMESTAMP"])
    delays = (messages.select(*POSITION_COLUMNS, "device_id",
                              (F.unix_micros("enqueued_time") - F.unix_micros(sent)).alias("delay"))
              .dropDuplicates(POSITION_COLUMNS)
              .groupBy("device_id", "delay").agg(F.count(F.lit(1)).alias("n")))
    device = Window.partitionBy("device_id")
    timed = F.when(F.col("delay").isNotNull(), F.col("n"))
    ranked = delays.select("*", F.sum(timed).over(device).alias("total"),
                           F.sum("n").over(device.orderBy(F.col("delay").asc_nulls_last())).alias("up_to"))

    def percentile(percent: int) -> Column:
        reached = F.col("up_to") * 100 >= F.col("total") * percent
        return F.min(F.when(reached, F.col("delay"))) / F.lit(1e6)

    def later_than(minutes: int) -> Column:
        return F.sum(F.when(F.col("delay") > minutes * 60_000_000, F.col("n")).otherwise(0))

    return ranked.groupBy("device_id").agg(
        F.sum("n").alias("messages"), F.sum(F.when(F.col("delay").isNull(), F.col("n")).otherwise(0)).alias("without_time"),
        percentile(50).alias("median_delay"), percentile(99).alias("p99_delay"),
        later_than(1).alias("late_1min"), later_than(10).alias("late_10min"), later_than(59).alias("late_59min"))
