"""Hourly AQI reports: one trigger at a time, whole-history backfills and trigger replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.functions.fingerprint import REPORT_HASH_FIELDS, report_uid
from aqiflow.functions.scales import category, overall_index
from aqiflow.functions.timecols import hour_bucket, hour_index, ts_literal
from aqiflow.operators.activity import station_activity
from aqiflow.operators.hourly import (
    LOOKBACK_HOURS,
    _index_select,
    _with_peaks,
    lookback_bounds,
    lookback_readings,
    station_hour_index,
    station_hour_table,
)
from aqiflow.operators.slices import hour_means, trigger_slices

# Report table, in column order.
REPORT_COLUMNS = ["measure_window_start_1hr", "measure_window_start_8hr", "measure_window_end",
                  "co_aqi", "so2_aqi", "no2_aqi", "o3_aqi", "general_aqi", "temp_avg",
                  "humidity_avg", "entry_uid", "sensor_id"]
REPORT_SCHEMA = ("measure_window_start_1hr timestamp, measure_window_start_8hr timestamp, measure_window_end timestamp, "
                 "co_aqi float, so2_aqi float, no2_aqi float, o3_aqi float, general_aqi int, temp_avg double, "
                 "humidity_avg double, entry_uid string, sensor_id string")

# Minutes between scheduled report triggers.
TRIGGER_MINUTES = 50


def finish_report(df: DataFrame, *, with_category: bool = False, extra: list[str] = ()) -> DataFrame:
    """Add the overall index and fingerprint and keep the report columns."""
    general = overall_index(F.col("co_aqi"), F.col("so2_aqi"), F.col("no2_aqi"), F.col("o3_aqi"))
    uid = report_uid(F.col("measure_window_end"), [F.col(c) for c in REPORT_HASH_FIELDS])
    out = df.select(*[c for c in df.columns if c not in ("general_aqi", "entry_uid")],
                    general.alias("general_aqi"), uid.alias("entry_uid"))
    cols = list(REPORT_COLUMNS)
    if with_category:
        out = out.withColumn("aqi_range", category(F.col("general_aqi")))
        cols.append("aqi_range")
    return out.select(*cols, *extra)


def trigger_batch(readings: DataFrame, as_of: dt.datetime,
                  batch_minutes: int = TRIGGER_MINUTES) -> DataFrame:
    """Readings of the micro-batch a trigger at ``as_of`` sees: the last ``batch_minutes``."""
    start = as_of - dt.timedelta(minutes=batch_minutes)
    return readings.filter((F.col("date_time") > ts_literal(start))
                           & (F.col("date_time") <= ts_literal(as_of)))


def active_stations(batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stations (null counts as one) whose last reading in the batch falls in the hour of ``as_of``."""
    h0, _ = lookback_bounds(as_of)
    return (station_activity(batch)
            .filter(F.col("max_timestamp_trunc") == ts_literal(h0))
            .select("sensor_id").distinct())


def hourly_report(readings: DataFrame, as_of: dt.datetime, *, batch: DataFrame | None = None,
                  batch_minutes: int = TRIGGER_MINUTES, lookback_hours: int = LOOKBACK_HOURS,
                  scales=None, with_category: bool = False) -> DataFrame:
    """One report row per station active at ``as_of``.

    ``batch`` is the micro-batch of new readings; by default the readings of
    the last ``batch_minutes``.  History is read only after the lookback
    cutoff.  A station active in the hour but without history for it (or a
    null station) gets null labels, indices and means and an overall index
    of 0.
    """
    h0, _ = lookback_bounds(as_of, lookback_hours)
    history = lookback_readings(readings, as_of, lookback_hours)
    if batch is None:
        batch = trigger_batch(history, as_of, batch_minutes)
    index = (station_hour_index(readings, as_of, lookback_hours=lookback_hours, scales=scales)
             .filter(F.col("measure_window_end") == ts_literal(h0)))
    joined = active_stations(batch, as_of).join(index, on="sensor_id", how="left")
    return finish_report(joined, with_category=with_category)


def station_hours(readings: DataFrame, *, peak: str = "lookback", scales=None,
                  hour_range: tuple[dt.datetime | None, dt.datetime] | None = None) -> DataFrame:
    """Index rows of every station-hour with readings; later readings never affect an hour.

    ``hour_range`` = ``[start, end)`` limits the output to those hours and the
    scan to what they need; a start of ``None`` takes all earlier hours.
    """
    stations = readings.filter(F.col("sensor_id").isNotNull())
    if hour_range is not None:
        start, end = hour_range
        stations = stations.filter(F.col("date_time") < ts_literal(end))
        if start is not None:
            stations = stations.filter(F.col("date_time") > ts_literal(start - dt.timedelta(hours=LOOKBACK_HOURS)))
    table = station_hour_table(stations, peak=peak, scales=scales)
    if hour_range is not None and start is not None:
        table = table.filter(F.col("measure_window_end") >= ts_literal(start))
    return table


def report_backfill(readings: DataFrame, *, peak: str = "lookback", scales=None,
                    hour_range: tuple[dt.datetime | None, dt.datetime] | None = None) -> DataFrame:
    """Report rows for every station-hour with readings, as each hour's last trigger would give them.

    ``peak="trailing"`` scores CO and O3 on true trailing 8-hour peaks;
    ``hour_range`` is that of :func:`station_hours`.
    """
    return finish_report(station_hours(readings, peak=peak, scales=scales, hour_range=hour_range))


def revised_rows(readings: DataFrame, added: DataFrame, published: DataFrame) -> DataFrame:
    """Report rows that ``published`` lacks or holds otherwise since ``added`` joined the ``readings``.

    A reading counts in its own hour and in the lookback of the ten after it,
    so readings twice as far around the added ones decide.  Adds ``change``
    (``added`` or ``revised``) and the former index, ``old_general_aqi``.
    """
    keys = ["sensor_id", "measure_window_end"]

    def hours_around(first: int, last: int) -> DataFrame:
        near = F.explode(F.sequence(F.lit(first), F.lit(last)))
        return (added.select("sensor_id", hour_bucket(F.col("date_time")).alias("hour")).distinct()
                .select("sensor_id", "hour", near.alias("n"))
                .select("sensor_id", (F.col("hour") + F.make_dt_interval(hours=F.col("n"))).alias("measure_window_end"))
                .distinct())

    needed = (readings.withColumn("measure_window_end", hour_bucket(F.col("date_time")))
              .join(hours_around(-LOOKBACK_HOURS, LOOKBACK_HOURS), keys, "left_semi"))
    fresh = report_backfill(needed).join(hours_around(0, LOOKBACK_HOURS), keys, "left_semi").select(*REPORT_COLUMNS)
    values = [c for c in REPORT_COLUMNS if c not in keys]
    old = published.select(*keys, F.struct(*values).alias("old"))
    return (fresh.join(old, keys, "left")
            .filter(F.col("old").isNull() | ~F.struct(*values).eqNullSafe(F.col("old")))
            .select(*REPORT_COLUMNS, F.when(F.col("old").isNull(), "added").otherwise("revised").alias("change"),
                    F.col("old.general_aqi").alias("old_general_aqi")))


def daily_bulletin(readings: DataFrame, unhealthy_above: int = 100) -> DataFrame:
    """Per station and day: reported hours, worst and mean index, the worst hour and its pollutant.

    The worst hour is the earliest with the day's largest index; its main
    pollutant has the largest sub-index, the first of CO, NO2, O3, SO2 if tied.
    """
    names = ("CO", "NO2", "O3", "SO2")
    worst = F.greatest(*[F.col(f"{n.lower()}_aqi") for n in names])
    main = F.coalesce(*[F.when(F.col(f"{n.lower()}_aqi") == worst, F.lit(n)) for n in names])
    end = F.col("measure_window_end")
    hours = report_backfill(readings).select("sensor_id", end, F.to_date(end).alias("date"), "general_aqi",
                                             main.alias("main_pollutant"))
    days = hours.groupBy("sensor_id", "date").agg(
        F.count(F.lit(1)).alias("hours"), F.max("general_aqi").alias("max_aqi"),
        F.max_by(F.struct(end.alias("hour"), "main_pollutant"),
                 F.struct("general_aqi", -F.unix_micros(end))).alias("worst"),
        F.avg("general_aqi").alias("mean_aqi"),
        F.count(F.when(F.col("general_aqi") > unhealthy_above, 1)).alias("unhealthy_hours"))
    return days.select("sensor_id", "date", "hours", "max_aqi", F.col("worst.hour").alias("worst_hour"),
                       F.col("worst.main_pollutant").alias("main_pollutant"), "mean_aqi", "unhealthy_hours")


def trigger_times(first: dt.datetime, until: dt.datetime,
                  every_minutes: int = TRIGGER_MINUTES) -> int:
    """Number of triggers ``first + k * every`` that fall before ``until``."""
    step = dt.timedelta(minutes=every_minutes)
    if until <= first:
        return 0
    return (until - first - dt.timedelta(microseconds=1)) // step + 1


def report_replay(readings: DataFrame, first: dt.datetime, until: dt.datetime, *,
                  every_minutes: int = TRIGGER_MINUTES, lookback_hours: int = LOOKBACK_HOURS,
                  scales=None) -> DataFrame:
    """What a scheduled report writes at every trigger ``first + k * every < until``, in one pass.

    Each reading belongs to exactly one trigger's micro-batch (the first
    trigger at or after it), since batches tile time.  Output: the rows of
    every trigger's report plus its ``as_of``.
    """
    _, cutoff = lookback_bounds(first, lookback_hours)
    scan = readings.filter((F.col("date_time") > ts_literal(cutoff)) & (F.col("date_time") <= ts_literal(until)))
    slices = trigger_slices(scan, first, every_minutes).withColumns({"stored": F.lit(True), "active": F.lit(True)})
    triggers = range(trigger_times(first, until, every_minutes))
    return reports_of_slices(slices, first, triggers, every_minutes=every_minutes, lookback_hours=lookback_hours,
                             scales=scales)


def reports_of_slices(slices: DataFrame, first: dt.datetime, triggers: range, *,
                      every_minutes: int = TRIGGER_MINUTES, lookback_hours: int = LOOKBACK_HOURS,
                      scales=None) -> DataFrame:
    """The reports of ``triggers`` from readings reduced by :func:`aqiflow.operators.slices.trigger_slices`.

    ``active`` marks slices whose station sent something for that report,
    ``stored`` those with readings in the history.  Running windows over the
    slices give each trigger's partial-hour maxima and means, and range
    windows its lookback peaks.
    """
    step_us = every_minutes * 60 * 1_000_000
    as_of = F.timestamp_micros(F.unix_micros(ts_literal(first)) + F.col("trigger") * F.lit(step_us))
    slices = slices.withColumn("hour_idx", hour_index(F.col("hour_start")))
    so_far = (Window.partitionBy("sensor_id", "hour_start").orderBy("trigger")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_hour = Window.partitionBy("sensor_id").orderBy("hour_idx")
    before = by_hour.rangeBetween(-(lookback_hours - 1), -1)
    oldest = by_hour.rangeBetween(-lookback_hours, -lookback_hours)

    def peak(name):
        return F.greatest(F.max(name).over(so_far), F.max(name).over(before), F.max(f"{name}_off_hour").over(oldest))

    def mean(name):
        return F.try_divide(F.sum(f"sum_{name}").over(so_far), F.sum(f"n_{name}").over(so_far))

    running = slices.select(
        "sensor_id", "hour_start", "trigger", "active", F.max("stored").over(so_far).alias("stored"),
        *[F.max(c).over(so_far).alias(c) for c in ("max_no2", "max_so2", "max_co", "max_o3")],
        mean("temp").alias("temp_avg"), mean("humidity").alias("humidity_avg"),
        peak("max_co").alias("max_co_8hrs"), peak("max_o3").alias("max_o3_8hrs"))

    # A slice is a trigger's report row when its readings fall in the trigger's own hour.
    reported = (running
                .filter(F.col("active") & (F.col("trigger") >= triggers.start) & (F.col("trigger") < triggers.stop))
                .withColumn("as_of", as_of)
                .filter(F.col("hour_start") == hour_bucket(F.col("as_of"))))
    scored = _index_select(reported, scales, extra=["as_of", "stored"])
    return _blank_without_history(scored)


def report_hours(hours: DataFrame, scales=None) -> DataFrame:
    """Report rows as :func:`report_backfill` gives them, from one merged slice per station and hour."""
    return finish_report(_index_select(_with_peaks(hours.select("*", *hour_means()), "lookback", LOOKBACK_HOURS), scales))


def _blank_without_history(scored: DataFrame) -> DataFrame:
    """A null station, or one without history in the hour, is reported with null labels, indices and means."""
    keep = F.col("sensor_id").isNotNull() & F.col("stored")
    blank = [F.when(keep, F.col(c)).alias(c) for c in
             ["measure_window_end", "measure_window_start_1hr", "measure_window_start_8hr",
              "co_aqi", "so2_aqi", "no2_aqi", "o3_aqi", "temp_avg", "humidity_avg"]]
    return finish_report(scored.select("sensor_id", "as_of", *blank), extra=["as_of"])
