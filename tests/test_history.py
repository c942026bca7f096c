"""Care of the stored readings, against plain-Python models over small real tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from aqiflow.operators.history import repair_readings
from aqiflow.plans import batch
from tests import brute
from tests.compare import assert_same_rows, spark_pandas
from tests.test_brute_force import READING_COLUMNS, frame, load


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def station(name):
    return None if name is None else name.strip(" ").lower()


def distinct_messages(data_dir):
    return list({(m["partition_id"], m["sequence_number"]): m for m in load(data_dir, "sensor_messages")}.values())


def test_refill_adds_only_lost_station_hours(spark, data_dir, tmp_path):
    def key(r):
        return station(r["sensor_id"]), brute._trunc(r["date_time"])

    stored = load(data_dir, "readings_history")
    held = {key(r) for r in stored}
    new = [r for r in brute.ingest(distinct_messages(data_dir)) if key(r) not in held]
    expected = frame([{**r, "refilled": False} for r in stored] + [{**r, "refilled": True} for r in new],
                     [*READING_COLUMNS, "refilled"])
    refills = str(tmp_path / "refills")
    for run in ("first", "first", "second"):  # a retry replaces its own rows, a later run finds nothing lost
        got = spark_pandas(batch.refill_lost_readings(spark, data_dir, refills=refills, run=run))
        assert_same_rows(got, expected)


def test_delivery_delays(spark, data_dir):
    delays, untimed = defaultdict(list), Counter()
    for m in distinct_messages(data_dir):
        sent = brute.device_instant((brute.decode(m["body"]) or {}).get("TIMESTAMP"))
        if sent is None:
            untimed[m["device_id"]] += 1
        else:
            delays[m["device_id"]].append((m["enqueued_time"] - sent) / dt.timedelta(microseconds=1) / 1e6)
    rows = []
    for device in delays.keys() | untimed.keys():
        d = sorted(delays[device])
        at = {p: d[math.ceil(len(d) * p / 100) - 1] if d else None for p in (50, 99)}
        rows.append({"device_id": device, "messages": len(d) + untimed[device], "without_time": untimed[device],
                     "median_delay": at[50], "p99_delay": at[99],
                     **{f"late_{n}min": sum(x > n * 60 for x in d) for n in (1, 10, 59)}})
    assert_same_rows(spark_pandas(batch.delivery_delays(spark, data_dir)), frame(rows, list(rows[0])), rel=1e-12)


def test_daily_air_quality(spark, data_dir):
    days = defaultdict(list)
    readings = [{**r, "sensor_id": station(r["sensor_id"])} for r in load(data_dir, "readings_history")]
    for r in brute.backfill(readings):
        days[r["sensor_id"], r["measure_window_end"].date()].append(r)
    rows = []
    for (sensor, day), hours in days.items():
        worst = min(hours, key=lambda r: (-r["general_aqi"], r["measure_window_end"]))
        rows.append({"sensor_id": sensor, "date": day, "hours": len(hours), "max_aqi": worst["general_aqi"],
                     "worst_hour": worst["measure_window_end"],
                     "main_pollutant": max(("CO", "NO2", "O3", "SO2"), key=lambda p: worst[f"{p.lower()}_aqi"]),
                     "mean_aqi": sum(r["general_aqi"] for r in hours) / len(hours),
                     "unhealthy_hours": sum(r["general_aqi"] > 100 for r in hours)})
    assert_same_rows(spark_pandas(batch.daily_air_quality(spark, data_dir)), frame(rows, list(rows[0])), rel=1e-12)


def test_repair_counts_every_removed_row(spark, data_dir):
    readings = spark.read.parquet(f"{data_dir}/readings_history.parquet")
    repaired = repair_readings(readings)
    assert repaired.agg({"stored": "sum"}).first()[0] == readings.count()
    kept = repaired.filter("kept").select(*READING_COLUMNS)
    again = repair_readings(kept)
    assert again.filter("not kept").isEmpty() and again.count() == kept.count()
