"""AQI reports from a readings stream: live, scheduled, per update and per closed hour."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqiflow.functions.timecols import TS_TEXT_FORMAT, floor_hour, hour_bucket, parse_ts_text, ts_literal, ts_text
from aqiflow.operators.hourly import LOOKBACK_HOURS
from aqiflow.operators.ingest import POSITION_COLUMNS
from aqiflow.operators.report import (
    TRIGGER_MINUTES,
    finish_report,
    report_backfill,
    report_hours,
    reports_of_slices,
    station_hours,
)
from aqiflow.operators.slices import SLICE_SCHEMA, merge_slices, slice_aggregates, trigger_slices, without_measures
from aqiflow.sources.tables import append_batch, path_exists, read_batches, stage
from aqiflow.streaming.activity import stream_station_activity
from aqiflow.streaming.keyed_table import KeyedTable
from aqiflow.streaming.readings import unseen_positions
from aqiflow.streaming.sinks import BATCH_COLUMN, batch_label

# Watermark on report window ends for update-mode reports.
REPORT_WATERMARK = "59 minutes"

# Lateness after which an hour counts as closed.
CLOSE_DELAY = dt.timedelta(minutes=1)

# A broker partition this far behind the others is silent and holds no hour open.
IDLE_AFTER = dt.timedelta(hours=2)

# Scheduled reports are spaced evenly from here on.
SCHEDULE_START = dt.datetime(1970, 1, 1)

HOUR = dt.timedelta(hours=1)


def live_report(readings: DataFrame, index_rows: DataFrame, h0: dt.datetime) -> DataFrame:
    """Report rows for the stations streaming in hour ``h0``, joined to a static station-hour index.

    ``index_rows`` holds the station-hour index rows of ``h0`` computed from
    stored history; the stream-static left join keeps stations without
    history (and the null station) with null indices.  Run in update mode.
    """
    in_hour = readings.filter(hour_bucket(F.col("date_time")) == ts_literal(h0))
    active = (stream_station_activity(in_hour)
              .filter(F.col("max_timestamp_trunc") == ts_literal(h0))
              .select("sensor_id", "window_start"))
    return finish_report(active.join(index_rows, on="sensor_id", how="left"))


def _hour_span(rows: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """The first and last ``hour_start`` of ``rows``; none without rows."""
    span = rows.agg(ts_text(F.min("hour_start")).alias("first"), ts_text(F.max("hour_start")).alias("last")).first()
    return None if span["first"] is None else (parse_ts_text(span["first"]), parse_ts_text(span["last"]))


class RollingReport:
    """``foreachBatch`` function over station activity: a live view that follows the current hour.

    The stations active in an hour are joined with its index rows from stored
    history.  These are read when the stream reaches a new hour and kept until
    it reaches the next; the hour just over is then written once more, from its
    complete history, and not touched again.
    """

    def __init__(self, spark: SparkSession, history: Callable[[], DataFrame], table: KeyedTable, work: str):
        self.spark, self.history, self.table, self.work = spark, history, table, work
        self.hours: tuple[dt.datetime, dt.datetime] | None = None
        self.index: DataFrame | None = None

    def __call__(self, activity: DataFrame, batch_id: int) -> None:
        active = activity.select(F.col("window_start").alias("hour_start"), "sensor_id")
        span = _hour_span(active)
        if span is not None and (self.hours is None or span[0] < self.hours[0] or span[1] > self.hours[1]):
            shown = self.table.read(upto=batch_id - 1).select("hour_start", "sensor_id")
            before = _hour_span(shown)
            if before is not None and before[1] < span[1]:
                active = active.union(shown.filter(F.col("hour_start") == ts_literal(before[1]))).distinct()
                span = min(span[0], before[1]), span[1]
            self.index = stage(station_hours(self.history(), hour_range=(span[0], span[1] + HOUR))
                               .withColumn("hour_start", F.col("measure_window_end")), self.work)
            self.hours = span
        if span is None:
            self.table.write(self.spark.createDataFrame([], self.table.schema), batch_id)
        else:
            joined = active.join(self.index, on=["hour_start", "sensor_id"], how="left")
            self.table.write(finish_report(joined, extra=["hour_start"]), batch_id)


def slice_table(spark: SparkSession, path: str, **options) -> KeyedTable:
    """A table of mergeable station-hour aggregates; every micro-batch adds its own."""
    return KeyedTable(spark, path, SLICE_SCHEMA, ["sensor_id", "hour_start", "trigger"], merge=merge_slices,
                      cluster_by="hour_start", **options)


def add_slices(table: KeyedTable, every_minutes: int = TRIGGER_MINUTES):
    """``foreachBatch`` function that reduces new readings and adds them to a table of slices."""
    return lambda readings, batch_id: table.write(trigger_slices(readings, SCHEDULE_START, every_minutes), batch_id)


def hour_totals(readings: DataFrame, delay: str = REPORT_WATERMARK) -> DataFrame:
    """The stream's own aggregates per station and hour so far (update mode); hours behind the watermark are final."""
    return (readings.filter(F.col("sensor_id").isNotNull()).withWatermark("date_time", delay)
            .groupBy(F.window("date_time", "1 hour").alias("w"), "sensor_id").agg(*slice_aggregates())
            .withColumns({"hour_start": F.col("w.start"), "trigger": F.lit(0).cast("long")}).drop("w"))


def report_update_writer(stored: KeyedTable, arrived: KeyedTable, report: KeyedTable):
    """``foreachBatch`` function over :func:`hour_totals`: the report rows that changed hours affect.

    An hour's CO and O3 count in the ten hours after it, so a late reading also
    revises those.  Rows come from at most eleven hourly aggregates per
    station, of ``stored`` history and of what has ``arrived``.
    """
    def write(totals: DataFrame, batch_id: int) -> None:
        arrived.write(totals, batch_id)
        changed = arrived.changes(batch_id).select("sensor_id", "hour_start")
        span = _hour_span(changed)
        if span is None:
            return
        reach = dt.timedelta(hours=LOOKBACK_HOURS)
        near = F.col("hour_start").between(ts_literal(span[0] - reach), ts_literal(span[1] + reach))
        hours = (stored.read().unionByName(arrived.read(upto=batch_id)).filter(near)
                 .join(changed.select("sensor_id").distinct(), "sensor_id", "left_semi"))
        ahead = F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_HOURS)))
        affected = (changed.select("sensor_id", "hour_start", ahead.alias("ahead"))
                    .select("sensor_id", (F.col("hour_start") + F.make_dt_interval(hours=F.col("ahead")))
                            .alias("measure_window_end")).distinct())
        rows = report_hours(merge_slices(hours, ["sensor_id", "hour_start"]))
        report.write(rows.join(affected, ["sensor_id", "measure_window_end"], "left_semi"), batch_id)
    return write


def scheduled_report_writer(stored: KeyedTable, refresh: Callable[[], None], report: KeyedTable, arrived: KeyedTable, *,
                            readings_path: str | None = None, checkpoint: str = "",
                            every_minutes: int = TRIGGER_MINUTES):
    """``foreachBatch`` function: the scheduled reports of the time a micro-batch covers.

    A micro-batch of one interval gives one report, a backlog one for each
    interval.  Stations of the batch are scored against stored history, of
    which ``refresh`` first adds what is new to ``stored``; a report then reads
    its lookback as one to three slices per station and hour, never readings.
    With ``readings_path``, the batch is appended to that table, and what has
    ``arrived`` counts as history too.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if readings_path is not None:
            label = batch_label(checkpoint, batch_id)
            append_batch(batch, readings_path, label, column=BATCH_COLUMN)
            batch = batch.sparkSession.read.schema(batch.schema).parquet(f"{readings_path}/{BATCH_COLUMN}={label}")
        add_slices(arrived, every_minutes)(batch, batch_id)
        sent = arrived.changes(batch_id)
        span = _hour_span(sent)
        if span is None:
            return
        refresh()
        history = stored.read()
        if readings_path is not None:  # a retried batch must not see what later ones added
            history = history.unionByName(arrived.read(upto=batch_id))
        history = history.filter(F.col("hour_start").between(
            ts_literal(span[0] - dt.timedelta(hours=LOOKBACK_HOURS)), ts_literal(span[1])))
        slices = (history.withColumns({"stored": F.lit(True), "active": F.lit(False)})
                  .unionByName(without_measures(sent).withColumns({"stored": F.lit(False), "active": F.lit(True)})))
        first, last = sent.agg(F.min("trigger"), F.max("trigger")).first()
        rows = reports_of_slices(merge_slices(slices, flags=["stored", "active"]), SCHEDULE_START,
                                 range(first, last + 1), every_minutes=every_minutes)
        report.write(rows, batch_id)
    return write


class ClosedHourReporter:
    """``foreachBatch`` function that reports each station-hour once, after it closes.

    Every micro-batch of readings (carrying their broker position) is stored
    as its own partition of a readings table, without positions the table
    already holds, so broker replays count once.  An hour closes when every
    broker partition has delivered a reading ``close_delay`` past its end;
    partitions that lag ``idle_after`` behind the furthest are silent and not
    waited for.  Closed hours are reported from the stored readings (only their
    lookback is scanned) and appended to the report table.  A reading that
    comes after its hour was reported goes to the ``late`` table as well; it
    still counts in the lookback of later hours.  All writes are keyed by the
    batch, so a retried batch rewrites the same rows.  :meth:`close` reports
    the remaining hours when the input has ended for good; new readings are
    refused from then on.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint: str,
                 close_delay: dt.timedelta = CLOSE_DELAY, idle_after: dt.timedelta = IDLE_AFTER):
        self.spark = spark
        self.readings_path = f"{root}/readings"
        self.report_path = f"{root}/report"
        self.late_path = f"{root}/late"
        self.progress_path = f"{root}/progress"
        self.checkpoint = checkpoint
        self.close_delay, self.idle_after = close_delay, idle_after
        self.final_label = batch_label(checkpoint, 0).split("-")[0] + "-final"

    def _progress_before(self, label: str) -> tuple[dict[int, dt.datetime], dt.datetime | None]:
        """The latest reading time of each broker partition, and the end of the reported hours."""
        if not path_exists(self.spark, self.progress_path):
            return {}, None
        rows = (self.spark.read.parquet(self.progress_path).filter(F.col(BATCH_COLUMN) < F.lit(label))
                .groupBy("partition_id").agg(ts_text(F.max("max_time")).alias("m"), ts_text(F.max("closed_until")).alias("c"))
                .collect())
        closed = [parse_ts_text(r["c"]) for r in rows if r["c"] is not None]
        return {r["partition_id"]: parse_ts_text(r["m"]) for r in rows}, max(closed, default=None)

    def _report(self, start: dt.datetime | None, end: dt.datetime, label: str) -> None:
        stored = read_batches(self.spark, self.readings_path, column=BATCH_COLUMN).drop(*POSITION_COLUMNS)
        append_batch(report_backfill(stored, hour_range=(start, end)), self.report_path, label, column=BATCH_COLUMN)

    def _record(self, label: str, reached: dict[int, dt.datetime], closed: dt.datetime | None) -> None:
        rows = self.spark.createDataFrame(
            [(p, t.strftime(TS_TEXT_FORMAT), closed and closed.strftime(TS_TEXT_FORMAT)) for p, t in reached.items()],
            "partition_id int, max_time string, closed_until string")
        rows = rows.withColumns({c: F.col(c).cast("timestamp") for c in ("max_time", "closed_until")})
        append_batch(rows.coalesce(1), self.progress_path, label, column=BATCH_COLUMN)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(self.checkpoint, batch_id)
        rows = batch.dropDuplicates(POSITION_COLUMNS).persist()
        try:
            new = rows
            if path_exists(self.spark, self.readings_path):
                stored = self.spark.read.parquet(self.readings_path).filter(F.col(BATCH_COLUMN) != label)
                new = unseen_positions(rows, stored, "date_time")
            if path_exists(self.spark, f"{self.progress_path}/{BATCH_COLUMN}={self.final_label}") and not new.isEmpty():
                raise ValueError("new readings after the input was closed; all hours have been reported")
            append_batch(new, self.readings_path, label, column=BATCH_COLUMN)
        finally:
            rows.unpersist()
        new = self.spark.read.schema(batch.schema).parquet(f"{self.readings_path}/{BATCH_COLUMN}={label}")
        reached, closed = self._progress_before(label)
        if closed is not None:
            late = new.filter(F.col("date_time") < ts_literal(closed))
            if not late.isEmpty():
                append_batch(late, self.late_path, label, column=BATCH_COLUMN)
        for r in new.groupBy("partition_id").agg(ts_text(F.max("date_time")).alias("t")).collect():
            reached[r["partition_id"]] = max(parse_ts_text(r["t"]), reached.get(r["partition_id"], dt.datetime.min))
        if reached:
            awake = max(reached.values()) - self.idle_after
            boundary = floor_hour(min(t for t in reached.values() if t >= awake) - self.close_delay)
            if closed is None or boundary > closed:
                self._report(closed, boundary, label)
                closed = boundary
        self._record(label, reached, closed)

    def close(self) -> None:
        """The input has ended: report every hour not reported yet, once."""
        reached, closed = self._progress_before(self.final_label)
        if not reached:
            return
        end = floor_hour(max(reached.values())) + dt.timedelta(hours=1)
        if closed is None or end > closed:
            self._report(closed, end, self.final_label)
        self._record(self.final_label, reached, max(end, closed or end))

    def report(self) -> DataFrame:
        return read_batches(self.spark, self.report_path, column=BATCH_COLUMN)
