"""Support of unhealthy hours and pollution by wind, against plain-Python models."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aqiflow.operators.investigate import COMPASS, compass_point
from aqiflow.plans import batch
from tests import brute
from tests.compare import assert_same_rows, spark_pandas
from tests.test_brute_force import frame, load

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_unhealthy_hours(spark, data_root, scale):
    readings = load(f"{data_root}/{scale}", "readings_history")
    distinct = brute._by_station(list({tuple(r.values()): r for r in readings}.values()))
    expected = []
    for row in brute.backfill(readings, corrected=True):
        if row["general_aqi"] > 100:
            h, n = row["measure_window_end"], 0
            for r in distinct[row["sensor_id"]]:
                t = r["date_time"]
                used = ["NO2", "SO2"] * (h <= t < h + brute.HOUR) + ["CO", "O3"] * (h - 10 * brute.HOUR < t < h + brute.HOUR)
                n += any(brute.score(p, r[f"data_{p.lower()}"], corrected=True) > 100 for p in used)
            expected.append({**row, "supporting_readings": n})
    assert min(r["supporting_readings"] for r in expected) == 1
    columns = ["sensor_id", "measure_window_end", "general_aqi", "supporting_readings"]
    assert_same_rows(spark_pandas(batch.confirm_unhealthy_hours(spark, f"{data_root}/{scale}")), frame(expected, columns))


def test_compass_points(spark):
    cases = {"N": 0, " nnw ": 15, "0": 0, "360": 0, "348": 15, "349": 0, "11": 0, "12": 1, "90": 4, "361": None, "-5": None,
             "12.5": None, "north": None, "": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "d string").select("d", compass_point(F.col("d"))).collect()
    assert dict(map(tuple, rows)) == cases


@pytest.mark.parametrize("scale", SCALES)
def test_pollution_by_wind(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"

    def distinct(name, key):
        for m in {(m["partition_id"], m["sequence_number"]): m for m in load(data_dir, name)}.values():
            payload = brute.decode(m["body"]) or {}
            text = payload.get(key)
            time = brute.device_instant(text) if isinstance(text, str) else None
            if time is not None:
                yield m, payload, brute._trunc(time)

    votes = defaultdict(Counter)
    for _, payload, hour in distinct("turbine_messages", "timestamp"):
        text = str(payload.get("winddirection") or "").strip().upper()
        if text in COMPASS:
            votes[hour][COMPASS.index(text)] += 1
        elif text.isdigit() and int(text) <= 360:
            votes[hour][int((int(text) + 11.25) // 22.5) % 16] += 1
    wind = {hour: COMPASS[min(v, key=lambda p: (-v[p], p))] for hour, v in votes.items()}
    groups = defaultdict(lambda: (set(), defaultdict(list)))
    for m, _, hour in distinct("sensor_messages", "TIMESTAMP"):
        if hour in wind:
            hours, values = groups[m["device_id"], wind[hour]]
            hours.add(hour)
            reading = brute.ingest([m], fill_zero=False)[0]
            for p in ("co", "o3", "no2", "so2"):
                values[p] += [reading[f"data_{p}"]] * (reading[f"data_{p}"] is not None)
    columns = ["device_id", "wind_direction", "hours", "mean_co", "mean_o3", "mean_no2", "mean_so2"]
    expected = [dict(zip(columns, [*key, len(hours), *[brute._mean(values[p]) for p in ("co", "o3", "no2", "so2")]]))
                for key, (hours, values) in groups.items()]
    assert_same_rows(spark_pandas(batch.pollution_by_wind(spark, data_dir)), frame(expected, columns), rel=1e-9)
