"""Jobs compared with plain-Python models over small real tables, odd rows included."""

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest

from aqiflow.plans import batch
from tests import brute
from tests.compare import assert_same_rows, spark_pandas

SCALES_UNDER_TEST = ["sf0.001", "odd"]


def load(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def frame(rows, columns):
    return pd.DataFrame([{c: r[c] for c in columns} for r in rows], columns=columns)


READING_COLUMNS = ["sensor_id", "entry_uid", "date_time", "data_co", "data_o3", "data_no2",
                   "data_so2", "humidity", "temp"]
REPORT_COLUMNS = ["measure_window_start_1hr", "measure_window_start_8hr", "measure_window_end",
                  "co_aqi", "so2_aqi", "no2_aqi", "o3_aqi", "general_aqi", "temp_avg",
                  "humidity_avg", "entry_uid", "sensor_id"]


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
@pytest.mark.parametrize("job,clock,fill", [
    (batch.ingest_readings, "arrival", True),
    (batch.ingest_readings_keep_nulls, "arrival", False),
    (batch.ingest_readings_device_time, "device", True),
], ids=["ingest", "keep_nulls", "device_time"])
def test_ingest(spark, data_root, scale, job, clock, fill):
    data_dir = f"{data_root}/{scale}"
    expected = brute.ingest(load(data_dir, "sensor_messages"), clock=clock, fill_zero=fill)
    assert_same_rows(spark_pandas(job(spark, data_dir)), frame(expected, READING_COLUMNS))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_validate_messages(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    seen, expected = set(), []
    for m in load(data_dir, "sensor_messages"):
        key = (m["partition_id"], m["sequence_number"])
        if key in seen:
            continue
        seen.add(key)
        status, mismatch = brute.classify(m)
        expected.append({**m, "status": status, "device_mismatch": mismatch})
    cols = ["partition_id", "sequence_number", "device_id", "status", "device_mismatch"]
    assert_same_rows(spark_pandas(batch.validate_messages(spark, data_dir)), frame(expected, cols))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_decode_turbine_messages(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = []
    for m in load(data_dir, "turbine_messages"):
        obj = brute.decode(m["body"])
        ts = brute.device_instant(obj.get("timestamp") if obj else None)
        text = {}
        for k in ("deviceId", "winddirection"):
            v = obj.get(k) if obj else None
            text[k] = v if v is None or isinstance(v, str) else str(v)
        expected.append({"timestamp": ts, **text,
                         **{k: brute.json_number(obj, k) for k in
                            ("temperature", "humidity", "windspeed", "rpm", "angle")},
                         "date": None if ts is None else ts.date()})
    cols = ["timestamp", "deviceId", "temperature", "humidity", "windspeed", "winddirection",
            "rpm", "angle", "date"]
    actual = spark_pandas(batch.decode_turbine_messages(spark, data_dir))
    assert_same_rows(actual, frame(expected, cols))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
@pytest.mark.parametrize("job,peak,corrected", [
    (batch.report_backfill, "lookback", False),
    (batch.report_backfill_trailing_8h, "trailing", False),
    (batch.report_backfill_corrected_co, "lookback", True),
], ids=["backfill", "trailing_8h", "corrected_co"])
def test_report_backfill(spark, data_root, scale, job, peak, corrected):
    data_dir = f"{data_root}/{scale}"
    expected = brute.backfill(load(data_dir, "readings_history"), peak=peak, corrected=corrected)
    assert_same_rows(spark_pandas(job(spark, data_dir)), frame(expected, REPORT_COLUMNS))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_messages_report_backfill(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    readings = brute.ingest(load(data_dir, "sensor_messages"))
    expected = brute.backfill(readings)
    assert_same_rows(spark_pandas(batch.messages_report_backfill(spark, data_dir)),
                     frame(expected, REPORT_COLUMNS))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_messages_report_backfill_keep_nulls(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    readings = brute.ingest(load(data_dir, "sensor_messages"), fill_zero=False)
    expected = brute.backfill(readings)
    assert_same_rows(spark_pandas(batch.messages_report_backfill_keep_nulls(spark, data_dir)),
                     frame(expected, REPORT_COLUMNS))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_device_time_report_backfill(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    readings = [r for r in brute.ingest(load(data_dir, "sensor_messages"), clock="device")
                if r["date_time"] is not None]
    expected = brute.backfill(readings)
    assert_same_rows(spark_pandas(batch.device_time_report_backfill(spark, data_dir)),
                     frame(expected, REPORT_COLUMNS))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_hourly_report(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    readings = load(data_dir, "readings_history")
    as_of = max(r["date_time"] for r in readings)
    expected = brute.hourly_report(readings, as_of)
    assert_same_rows(spark_pandas(batch.hourly_report(spark, data_dir)), frame(expected, REPORT_COLUMNS))
    with_cat = spark_pandas(batch.hourly_report_with_category(spark, data_dir))
    for r in expected:
        r["aqi_range"] = brute.category(r["general_aqi"])
    assert_same_rows(with_cat, frame(expected, REPORT_COLUMNS + ["aqi_range"]))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_report_replay_per_trigger(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = brute.replay(load(data_dir, "readings_history"),
                            batch.REPLAY_FIRST_TRIGGER, batch.REPLAY_UNTIL)
    actual = spark_pandas(batch.report_replay_per_trigger(spark, data_dir))
    assert_same_rows(actual, frame(expected, REPORT_COLUMNS + ["as_of"]))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_score_with_scales(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = brute.score_with_scales(load(data_dir, "readings_history"), load(data_dir, "aqi_scales"))
    cols = ["scale_id", "sensor_id", "measure_window_end", "co_index", "o3_index", "no2_index",
            "so2_index", "overall_index"]
    assert_same_rows(spark_pandas(batch.score_with_scales(spark, data_dir)), frame(expected, cols))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_score_long_measures(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = []
    for r in load(data_dir, "readings_history"):
        for p, c in [("NO2", "data_no2"), ("SO2", "data_so2"), ("CO", "data_co"), ("O3", "data_o3")]:
            expected.append({"sensor_id": r["sensor_id"], "date_time": r["date_time"],
                             "entry_uid": r["entry_uid"], "pollutant": p, "value": r[c],
                             "aqi": brute.score(p, r[c])})
    cols = ["sensor_id", "date_time", "entry_uid", "pollutant", "value", "aqi"]
    assert_same_rows(spark_pandas(batch.score_long_measures(spark, data_dir)), frame(expected, cols))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_score_station_hours(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    groups = {}
    for r in load(data_dir, "readings_history"):
        if r["sensor_id"] is None:
            continue
        groups.setdefault((r["sensor_id"], brute._trunc(r["date_time"])), []).append(r)
    expected = []
    for (sid, h), rows in groups.items():
        idx = {p: brute.score(p, max(r[c] for r in rows)) for p, c in
               [("NO2", "data_no2"), ("SO2", "data_so2"), ("CO", "data_co"), ("O3", "data_o3")]}
        g = max(idx.values())
        expected.append({"sensor_id": sid, "hour_start": h, "no2_aqi": idx["NO2"], "so2_aqi": idx["SO2"],
                         "co_aqi": idx["CO"], "o3_aqi": idx["O3"], "general_aqi": g,
                         "aqi_range": brute.category(g)})
    cols = ["sensor_id", "hour_start", "no2_aqi", "so2_aqi", "co_aqi", "o3_aqi", "general_aqi", "aqi_range"]
    assert_same_rows(spark_pandas(batch.score_station_hours(spark, data_dir)), frame(expected, cols))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_message_quality_daily(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    groups, seen = {}, set()
    for m in load(data_dir, "sensor_messages"):
        g = groups.setdefault((m["device_id"], m["enqueued_time"].date()),
                              {"messages": 0, "replayed": 0, "ok": 0, "malformed": 0, "no_station": 0,
                               "no_pollutants": 0, "device_mismatch": 0})
        g["messages"] += 1
        key = (m["partition_id"], m["sequence_number"])
        if key in seen:
            g["replayed"] += 1
            continue
        seen.add(key)
        status, mismatch = brute.classify(m)
        g[status] += 1
        g["device_mismatch"] += int(mismatch)
    expected = [{"device_id": d, "date": day, **g} for (d, day), g in groups.items()]
    cols = ["device_id", "date", "messages", "replayed", "ok", "malformed", "no_station",
            "no_pollutants", "device_mismatch"]
    assert_same_rows(spark_pandas(batch.message_quality_daily(spark, data_dir)), frame(expected, cols))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_readings_by_date_files(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = [{**r, "date": r["date_time"].date()} for r in load(data_dir, "readings_history")]
    assert_same_rows(spark_pandas(batch.readings_by_date_files(spark, data_dir)), frame(expected, [*READING_COLUMNS, "date"]))


@pytest.mark.parametrize("scale", SCALES_UNDER_TEST)
def test_trailing_station_hour_index(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    columns = ["sensor_id", "measure_window_end", "no2_aqi", "so2_aqi", "co_aqi", "o3_aqi"]
    got = batch.station_hour_index_trailing(spark, data_dir).filter("sensor_id is not null").select(*columns)
    assert_same_rows(spark_pandas(got), frame(brute.backfill(load(data_dir, "readings_history"), peak="trailing"), columns))
