"""Streaming jobs over landed broker messages.

Each job reads a message table (a file or a folder of files) as a stream,
runs it to the end of the available input (``availableNow``), and returns
what its sink holds.  ``work`` is the job's folder for checkpoints and
tables: running a job again with the same ``work`` resumes from its
checkpoint, which is how a stop and restart is exercised.
``max_files_per_trigger`` sets micro-batch sizes for folders of files.  Jobs
that go by the order of arrival sort what has landed first; ``per_batch`` is
the number of messages that they take at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqiflow.functions.timecols import floor_hour, ts_literal
from aqiflow.operators.activity import ACTIVITY_SCHEMA
from aqiflow.operators.hourly import station_hour_index
from aqiflow.operators.ingest import POSITION_COLUMNS, READING_COLUMNS, decode_turbine_messages, ingest_readings
from aqiflow.operators.report import REPORT_COLUMNS, REPORT_SCHEMA
from aqiflow.operators.slices import SLICE_SCHEMA
from aqiflow.plans.common import (
    READINGS_HISTORY,
    SENSOR_MESSAGES,
    TURBINE_MESSAGES,
    latest_time,
    start,
)
from aqiflow.session import run_dir
from aqiflow.sources.backlog import MESSAGES_PER_SLICE, TimeSlices, run_in_order
from aqiflow.sources.broker import stream_messages
from aqiflow.sources.tables import read_table, stage, table_path
from aqiflow.streaming.activity import stream_station_activity as activity_stream
from aqiflow.streaming.alarms import ALARM_SCHEMA, alarm_writer
from aqiflow.streaming.keyed_table import KeyedTable
from aqiflow.streaming.readings import missing_rows_writer, start_file_sink
from aqiflow.streaming.reports import (
    ClosedHourReporter,
    RollingReport,
    add_slices,
    hour_totals,
    live_report,
    report_update_writer,
    scheduled_report_writer,
    slice_table,
)
from aqiflow.streaming.sinks import run_to_end, start_batches


def _source(spark, data_dir, name, source, max_files):
    start(spark)
    path = source or table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    return stream_messages(spark, path, schema, max_files_per_trigger=max_files)


def _run_in_order(spark, data_dir, w, source, per_batch, start_query) -> None:
    """Run a job on the station messages in order of arrival, whatever the order in which they have landed."""
    landed = _source(spark, data_dir, SENSOR_MESSAGES, source, None)
    slices = TimeSlices(spark, f"{w}/backlog", landed.schema, per_slice=per_batch)
    run_in_order(slices, landed, f"{w}/landing", start_query, run_to_end)


def _work(spark, name, work):
    return work or run_dir(spark, name)


def stream_ingest_readings(spark: SparkSession, data_dir: str, *, source=None, work=None,
                           max_files_per_trigger=None) -> DataFrame:
    """Station messages ingested continuously into a readings table (exactly-once file sink)."""
    w = _work(spark, "stream_ingest", work)
    stream = ingest_readings(_source(spark, data_dir, SENSOR_MESSAGES, source, max_files_per_trigger))
    run_to_end(start_file_sink(stream, f"{w}/readings", f"{w}/checkpoint"))
    return spark.read.schema(stream.schema).parquet(f"{w}/readings").select(*READING_COLUMNS)


def stream_dedup_messages(spark: SparkSession, data_dir: str, *, source=None, work=None,
                          max_files_per_trigger=None) -> DataFrame:
    """Broker replays dropped from the live message stream.

    The output table is the state of seen messages: each micro-batch keeps
    only positions it does not hold yet, exact in any arrival order and
    across stops, restarts and retried batches.
    """
    w = _work(spark, "stream_dedup", work)
    messages = _source(spark, data_dir, SENSOR_MESSAGES, source, max_files_per_trigger)
    checkpoint = f"{w}/checkpoint"
    run_to_end(start_batches(messages, missing_rows_writer(spark, f"{w}/messages", "enqueued_time"), checkpoint))
    return spark.read.schema(messages.schema).parquet(f"{w}/messages").select(*messages.columns)


def stream_station_activity(spark: SparkSession, data_dir: str, *, source=None, work=None,
                            per_batch: int = MESSAGES_PER_SLICE) -> DataFrame:
    """Stateful last-seen time per station and hour, kept as an update-mode table."""
    w = _work(spark, "stream_activity", work)
    table = KeyedTable(spark, f"{w}/activity", ACTIVITY_SCHEMA, ["sensor_id", "window_start"])
    _run_in_order(spark, data_dir, w, source, per_batch, lambda messages: start_batches(
        activity_stream(ingest_readings(messages)), table.write, f"{w}/checkpoint", mode="update"))
    return table.read()


def late_device_time_activity(spark: SparkSession, data_dir: str, *, source=None, work=None,
                              max_files_per_trigger=None) -> DataFrame:
    """Hourly activity by device clock; rows later than the watermark are dropped, hours appended as they close."""
    w = _work(spark, "device_activity", work)
    readings = ingest_readings(_source(spark, data_dir, SENSOR_MESSAGES, source, max_files_per_trigger),
                               clock="device")
    activity = activity_stream(readings)
    run_to_end(start_file_sink(activity, f"{w}/activity", f"{w}/checkpoint"))
    return spark.read.schema(activity.schema).parquet(f"{w}/activity")


def stream_turbine_to_files(spark: SparkSession, data_dir: str, *, source=None, work=None,
                            max_files_per_trigger=None) -> DataFrame:
    """Turbine messages decoded continuously into date-partitioned files."""
    w = _work(spark, "stream_turbine", work)
    decoded = decode_turbine_messages(_source(spark, data_dir, TURBINE_MESSAGES, source,
                                              max_files_per_trigger))
    run_to_end(start_file_sink(decoded, f"{w}/turbine", f"{w}/checkpoint", partition_by=["date"]))
    return spark.read.schema(decoded.schema).parquet(f"{w}/turbine").select(*decoded.columns)


def idempotent_readings_append(spark: SparkSession, data_dir: str, *, source=None, work=None,
                               table=None, max_files_per_trigger=None) -> DataFrame:
    """Readings appended so that no broker message is ever stored twice, across replays, retries and reruns.

    ``table`` is the target readings table (default: inside ``work``), which
    may already hold plain readings; a rerun with a new ``work`` into the same
    table adds nothing.
    """
    w = _work(spark, "idempotent_append", work)
    target = table or f"{w}/readings"
    readings = ingest_readings(_source(spark, data_dir, SENSOR_MESSAGES, source, max_files_per_trigger),
                               keep_position=True)
    checkpoint = f"{w}/checkpoint"
    run_to_end(start_batches(readings, missing_rows_writer(spark, target, "date_time"), checkpoint))
    return spark.read.schema(readings.schema).parquet(target)


def stream_live_report(spark: SparkSession, data_dir: str, *, as_of: dt.datetime | None = None,
                       source=None, work=None, max_files_per_trigger=None) -> DataFrame:
    """Live report for the hour of ``as_of`` (default: latest stored reading), updated as messages arrive."""
    w = _work(spark, "stream_live_report", work)
    history = read_table(spark, data_dir, READINGS_HISTORY)
    as_of = as_of or latest_time(history)
    h0 = floor_hour(as_of)
    index = stage(station_hour_index(history, as_of).filter(F.col("measure_window_end") == ts_literal(h0)), w)
    readings = ingest_readings(_source(spark, data_dir, SENSOR_MESSAGES, source, max_files_per_trigger))
    report = live_report(readings, index, h0)
    table = KeyedTable(spark, f"{w}/report", report.schema, ["sensor_id"])
    run_to_end(start_batches(report, table.write, f"{w}/checkpoint", mode="update"))
    return table.read()


def stream_live_report_rolling(spark: SparkSession, data_dir: str, *, source=None, work=None,
                               per_batch: int = MESSAGES_PER_SLICE) -> DataFrame:
    """Live view that moves on with the hour and then reads the stored history anew; past hours keep their last state."""
    w = _work(spark, "stream_rolling_report", work)
    table = KeyedTable(spark, f"{w}/report", f"hour_start timestamp, {REPORT_SCHEMA}", ["hour_start", "sensor_id"])
    writer = RollingReport(spark, lambda: read_table(spark, data_dir, READINGS_HISTORY), table, w)
    _run_in_order(spark, data_dir, w, source, per_batch, lambda messages: start_batches(
        activity_stream(ingest_readings(messages)), writer, f"{w}/checkpoint", mode="update"))
    return table.read()


def _stored_slices(spark, data_dir, w):
    """The stored history as hourly aggregates, and a function that adds what was stored since the last call."""
    table = slice_table(spark, f"{w}/stored-hours")

    def refresh() -> None:
        new = _source(spark, data_dir, READINGS_HISTORY, None, None)
        run_to_end(start_batches(new, add_slices(table), f"{w}/stored-checkpoint"))
    return table, refresh


def stream_report_updates(spark: SparkSession, data_dir: str, *, source=None, work=None,
                          per_batch: int = MESSAGES_PER_SLICE) -> DataFrame:
    """Report rows over stored and streamed readings, rewritten whenever arriving messages change them."""
    w = _work(spark, "stream_report_updates", work)
    stored, refresh = _stored_slices(spark, data_dir, w)
    refresh()
    arrived = KeyedTable(spark, f"{w}/arrived", SLICE_SCHEMA, ["sensor_id", "hour_start"], cluster_by="hour_start")
    report = KeyedTable(spark, f"{w}/report", REPORT_SCHEMA, ["sensor_id", "measure_window_end"])
    writer = report_update_writer(stored, arrived, report)
    _run_in_order(spark, data_dir, w, source, per_batch, lambda messages: start_batches(
        hour_totals(ingest_readings(messages)), writer, f"{w}/checkpoint", mode="update"))
    return report.read()


def _run_schedule(spark, data_dir, name, source, work, max_files, every, *, store: bool) -> DataFrame:
    w = _work(spark, name, work)
    readings = ingest_readings(_source(spark, data_dir, SENSOR_MESSAGES, source, max_files))
    stored, refresh = _stored_slices(spark, data_dir, w)
    report = KeyedTable(spark, f"{w}/report", f"{REPORT_SCHEMA}, as_of timestamp", ["sensor_id", "as_of"])
    writer = scheduled_report_writer(stored, refresh, report, slice_table(spark, f"{w}/arrived-hours"),
                                     checkpoint=f"{w}/checkpoint", readings_path=f"{w}/readings" if store else None)
    run_to_end(start_batches(readings, writer, f"{w}/checkpoint", every=every))
    return report.read()


def stream_scheduled_report(spark: SparkSession, data_dir: str, *, source=None, work=None,
                            max_files_per_trigger=None, every: str | None = None) -> DataFrame:
    """The 50-minute report of the stations that send, scored against freshly read history.

    ``every="50 minutes"`` keeps the job running on that schedule; by default
    it works off what has arrived, with a report for every interval covered.
    """
    return _run_schedule(spark, data_dir, "stream_scheduled_report", source, work, max_files_per_trigger, every,
                         store=False)


def stream_ingest_and_report(spark: SparkSession, data_dir: str, *, source=None, work=None,
                             max_files_per_trigger=None, every: str | None = None) -> DataFrame:
    """One message stream into two sinks: readings are stored first, then the scheduled report counts them in."""
    return _run_schedule(spark, data_dir, "stream_ingest_and_report", source, work, max_files_per_trigger, every,
                         store=True)


def stream_pollution_alarms(spark: SparkSession, data_dir: str, *, source=None, work=None,
                            per_batch: int = MESSAGES_PER_SLICE) -> DataFrame:
    """One row per pollution alarm of a device, written when it opens and again when it closes."""
    w = _work(spark, "stream_alarms", work)
    alarms = KeyedTable(spark, f"{w}/alarms", ALARM_SCHEMA, POSITION_COLUMNS)
    writer = alarm_writer(spark, alarms, w, f"{w}/checkpoint")
    _run_in_order(spark, data_dir, w, source, per_batch,
                  lambda messages: start_batches(messages, writer, f"{w}/checkpoint"))
    return alarms.read()


def closed_hour_reports(spark: SparkSession, data_dir: str, *, source=None, work=None,
                        per_batch: int = MESSAGES_PER_SLICE, end_of_input: bool = False) -> DataFrame:
    """One final report row per station and closed hour, from the replay-free message stream.

    A stop leaves open hours open.  ``end_of_input`` says that no more
    messages will ever come, and reports them too.
    """
    w = _work(spark, "stream_complete_hours", work)
    checkpoint = f"{w}/checkpoint"
    reporter = ClosedHourReporter(spark, w, checkpoint)
    _run_in_order(spark, data_dir, w, source, per_batch, lambda messages: start_batches(
        ingest_readings(messages, keep_position=True), reporter, checkpoint))
    if end_of_input:
        reporter.close()
    return reporter.report().select(*REPORT_COLUMNS)


def stream_hourly_report_complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed-hour reports of a message table that is complete."""
    return closed_hour_reports(spark, data_dir, end_of_input=True)
