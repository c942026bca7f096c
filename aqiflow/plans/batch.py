"""Batch jobs over stored readings, broker message logs and scale tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqiflow.functions.scales import CORRECTED_SCALES
from aqiflow.functions.units import ppm_to_ppb, to_mass_concentration
from aqiflow.operators import activity, audit, history, hourly, ingest, investigate, messages, report, scoring
from aqiflow.operators.activity_join import trailing_interval_join as pair_trailing_readings
from aqiflow.plans.common import (
    AQI_SCALES,
    TURBINE_MESSAGES,
    latest_time,
    report_table,
    with_field,
    messages as read_messages,
    readings as read_readings,
    write_readings_table,
    write_report_table,
)
from aqiflow.session import run_dir
from aqiflow.sources.tables import append_batch, path_exists, read_batches, read_table, stage, write_partitioned

# Scheduled-report replay: first trigger and end of the stored history (local time).
REPLAY_FIRST_TRIGGER = dt.datetime(2024, 3, 1, 0, 50)
REPLAY_UNTIL = dt.datetime(2024, 3, 15, 0, 0)

# Hour ranges merged one after another by the upsert backfill (local time).
UPSERT_RANGES = (
    (dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 8)),
    (dt.datetime(2024, 3, 6), dt.datetime(2024, 3, 12)),
)


# --- stored readings: activity -------------------------------------------------

def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored reading of every station."""
    return activity.latest_reading(read_readings(spark, data_dir))


def station_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading time of every station and its hour."""
    return activity.station_last_seen(read_readings(spark, data_dir))


def network_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading time over the whole network and its hour."""
    return activity.network_last_seen(read_readings(spark, data_dir))


def trailing_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's last-seen hour with its readings of the 8 hours before."""
    return pair_trailing_readings(read_readings(spark, data_dir))


def station_activity_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-seen time per station in every tumbling hour of the history."""
    return activity.station_activity(read_readings(spark, data_dir))


def activity_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station activity windows, newest first."""
    return station_activity_all(spark, data_dir).orderBy(F.col("window_start").desc())


# --- stored readings: rollups and scores ----------------------------------------

def hourly_rollup_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly maxima and means of every station over the whole history."""
    return hourly.hourly_rollup(read_readings(spark, data_dir))


def score_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-hour scored on its own maxima, with overall index and category."""
    return scoring.score_station_hours(read_readings(spark, data_dir))


def score_long_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-format measurements scored by pollutant name."""
    return scoring.score_long_measures(read_readings(spark, data_dir))


def score_with_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-hour scored against each scale of the scales table."""
    return scoring.score_with_scales(read_readings(spark, data_dir),
                                     read_table(spark, data_dir, AQI_SCALES))


def readings_mass_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings in mass-concentration units."""
    r = read_readings(spark, data_dir)
    return r.select(
        "sensor_id", "entry_uid", "date_time",
        to_mass_concentration(F.col("data_co"), "CO").alias("co_mg_m3"),
        to_mass_concentration(ppm_to_ppb(F.col("data_o3")), "O3").alias("o3_ug_m3"),
        to_mass_concentration(F.col("data_no2"), "NO2").alias("no2_ug_m3"),
        to_mass_concentration(F.col("data_so2"), "SO2").alias("so2_ug_m3"))


def verify_reading_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of stored rows whose fingerprint does not match their values."""
    return audit.verify_reading_uids(read_readings(spark, data_dir))


def reading_uid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints shared by several stored rows."""
    return audit.reading_uid_collisions(read_readings(spark, data_dir))


def readings_by_date_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings written to date-partitioned files, read back."""
    r = read_readings(spark, data_dir)
    path = run_dir(spark, "readings_by_date") + "/readings"
    write_partitioned(r.withColumn("date", F.to_date("date_time")), path, ["date"])
    return spark.read.schema(with_field(r.schema, "date")).parquet(path)


def clean_readings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings without double appends and unparseable messages, one spelling per station.

    Removed rows go to a table of their own, each with the times it was removed.
    """
    path = run_dir(spark, "clean_readings")
    repaired = history.repair_readings(read_readings(spark, data_dir))
    repaired.write.partitionBy("kept").parquet(path + "/checked")
    checked = spark.read.schema(repaired.schema).parquet(path + "/checked")
    unparseable = F.col("sensor_id").isNull()
    for name in ingest.MEASURE_KEYS:
        unparseable &= F.col(name) == 0
    removed = checked.withColumn("removed", F.col("stored") - F.col("kept").cast("long")).filter("removed > 0")
    (removed.select("stored_id", *ingest.READING_COLUMNS, "removed", unparseable.alias("unparseable"))
     .write.parquet(path + "/removed"))
    return checked.filter("kept").select(*ingest.READING_COLUMNS)


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a station was silent for longer than a report interval."""
    r = read_readings(spark, data_dir)
    return history.station_outages(r, latest_time(r))


def refill_lost_readings(spark: SparkSession, data_dir: str, *, refills: str | None = None,
                         run: str = "first") -> DataFrame:
    """The readings table with the station-hours that it lost refilled from the message log.

    ``refills`` holds what earlier runs added and belongs to the table.  A
    retry of a failed run names the same ``run`` and replaces what that run
    had written; any other run adds only what is still missing.
    """
    stored = read_readings(spark, data_dir)
    path = refills or run_dir(spark, "refill") + "/refills"
    held = stored
    if path_exists(spark, path):
        held = stored.unionByName(spark.read.parquet(path).filter(F.col("run") != f"run-{run}").drop("run"))
    append_batch(history.lost_readings(read_messages(spark, data_dir), held), path, f"run-{run}", column="run")
    return (stored.withColumn("refilled", F.lit(False))
            .unionByName(read_batches(spark, path, column="run").withColumn("refilled", F.lit(True))))


# --- broker messages -----------------------------------------------------------

def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station messages to stored readings, appended to a readings table."""
    return _append_readings(spark, ingest.ingest_readings(read_messages(spark, data_dir)), "ingest")


def ingest_readings_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station messages stamped with the device clock."""
    return ingest.ingest_readings(read_messages(spark, data_dir), clock="device")


def ingest_readings_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station messages with absent measures left null."""
    return ingest.ingest_readings(read_messages(spark, data_dir), fill_zero=False)


def _append_readings(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(spark, name) + "/readings"
    append_batch(rows, path, "run")
    return read_batches(spark, path)


def dedup_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log with broker replays removed."""
    return messages.dedup_messages(read_messages(spark, data_dir))


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every broker message, stored by status; only unusable ones keep their raw body."""
    unusable = F.col("status") != "ok"
    classified = messages.classify_messages(read_messages(spark, data_dir))
    classified = messages.dedup_messages(classified.withColumn("body", F.when(unusable, F.col("body"))))
    path = run_dir(spark, "validate_messages") + "/classified"
    write_partitioned(classified, path, ["status"])
    return spark.read.schema(classified.schema).parquet(path).select(
        "partition_id", "sequence_number", "device_id", "status", "device_mismatch")


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending device and day: messages, replays, payload statuses and station mismatches."""
    return messages.message_quality(read_messages(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each device's messages reach the broker, for choosing watermarks and finding bad clocks."""
    return history.delivery_delays(read_messages(spark, data_dir))


def decode_turbine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine payloads flattened and written to date-partitioned files, read back."""
    decoded = ingest.decode_turbine_messages(read_messages(spark, data_dir, TURBINE_MESSAGES))
    path = run_dir(spark, "turbine") + "/turbine"
    write_partitioned(decoded, path, ["date"])
    return spark.read.schema(decoded.schema).parquet(path).select(*ingest.TURBINE_COLUMNS)


# --- reports --------------------------------------------------------------------

def station_hour_index(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per station and hour of the lookback before ``as_of`` (default: latest reading)."""
    r = read_readings(spark, data_dir)
    return hourly.station_hour_index(r, as_of or latest_time(r))


def station_hours_newest_first(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The station-hour index, newest hour first, then by station."""
    return station_hour_index(spark, data_dir, as_of).orderBy(
        F.col("measure_window_end").desc(), F.col("sensor_id").asc_nulls_first())


def station_hour_index_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-hour over the whole history with true trailing 8-hour peaks."""
    return hourly.station_hour_table(read_readings(spark, data_dir), peak="trailing")


def hourly_report(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                  with_category: bool = False, *, table: str | None = None) -> DataFrame:
    """One trigger's report at ``as_of`` (default: latest reading), appended to the trigger reports at ``table``.

    Reporting the same time again replaces its rows.  Returns the whole table, by default a new one.
    """
    r = read_readings(spark, data_dir)
    as_of = as_of or latest_time(r)
    rows = report.hourly_report(r, as_of, with_category=with_category)
    path = table or run_dir(spark, "hourly_report") + "/report"
    append_batch(rows, path, as_of.strftime("%Y%m%dT%H%M%S%f"), column="as_of_label")
    return read_batches(spark, path, column="as_of_label")


def hourly_report_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report with its AQI category written too."""
    return hourly_report(spark, data_dir, with_category=True)


def report_backfill(spark: SparkSession, data_dir: str, *, table: str | None = None) -> DataFrame:
    """Every station-hour of the history reported in one pass, into the report table at ``table``."""
    rows = report.report_backfill(read_readings(spark, data_dir))
    return write_report_table(spark, rows, "report_backfill", table)


def revise_published_reports(spark: SparkSession, data_dir: str, *, table: str | None = None,
                             refills: str | None = None) -> DataFrame:
    """Refill lost readings, bring the published report table up to date, and return the rows that this changed.

    A report table that doesn't exist yet is first published from the stored
    readings.  Only station-hours within a refilled reading's reach are reported
    again.  Readers see all changes at once; after a failure, run it again.
    """
    root = run_dir(spark, "revise_reports")
    published = report_table(spark, table or f"{root}/report")
    if not published.exists():
        published.merge(report.report_backfill(read_readings(spark, data_dir)))
    held = refill_lost_readings(spark, data_dir, refills=refills or f"{root}/refills", run=root.rsplit("-", 1)[1])
    revised = stage(report.revised_rows(held.drop("refilled"), held.filter("refilled"), published.read()), root)
    published.merge(revised)
    return revised


def daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bulletin per station: worst and mean index, what caused the worst hour, unhealthy hours."""
    r = read_readings(spark, data_dir)
    return report.daily_bulletin(r.withColumn("sensor_id", history.station_name(F.col("sensor_id"))))


def confirm_unhealthy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhealthy station-hours with the number of readings behind each, to tell pollution from a sensor's spike."""
    return investigate.unhealthy_hours(read_readings(spark, data_dir))


def pollution_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollution of each station by the wind direction that turbines measured in the same hour."""
    return investigate.pollution_by_wind(read_messages(spark, data_dir), read_messages(spark, data_dir, TURBINE_MESSAGES))


def report_backfill_corrected_co(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with the corrected CO scale."""
    return report.report_backfill(read_readings(spark, data_dir), scales=CORRECTED_SCALES)


def report_backfill_trailing_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with CO and O3 on true trailing 8-hour peaks."""
    return report.report_backfill(read_readings(spark, data_dir), peak="trailing")


def report_replay_per_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the 50-minute scheduled report writes at every trigger of the history."""
    return report.report_replay(read_readings(spark, data_dir), REPLAY_FIRST_TRIGGER, REPLAY_UNTIL)


def report_backfill_upsert(spark: SparkSession, data_dir: str, ranges=UPSERT_RANGES, *,
                           table: str | None = None) -> DataFrame:
    """Backfilled hour ranges merged one after another into a report table keyed by station and hour."""
    r = read_readings(spark, data_dir)
    table = table or run_dir(spark, "report_upsert") + "/report"
    for hour_range in ranges:
        merged = write_report_table(spark, report.report_backfill(r, hour_range=hour_range), "report_upsert", table)
    return merged


def messages_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every station message, store the readings, then backfill every station-hour."""
    stored = write_readings_table(spark, ingest.ingest_readings(read_messages(spark, data_dir)),
                                  "messages_readings")
    return write_report_table(spark, report.report_backfill(stored), "messages_report")


def messages_report_backfill_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end with absent measures kept null."""
    stored = write_readings_table(
        spark, ingest.ingest_readings(read_messages(spark, data_dir), fill_zero=False),
        "messages_readings_keep_nulls")
    return write_report_table(spark, report.report_backfill(stored), "messages_report_keep_nulls")


def device_time_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end by device time: late buffered readings land in the hours they were measured."""
    rows = (ingest.ingest_readings(read_messages(spark, data_dir), clock="device")
            .filter(F.col("date_time").isNotNull()))
    stored = write_readings_table(spark, rows, "device_time_readings")
    return write_report_table(spark, report.report_backfill(stored), "device_time_report")
