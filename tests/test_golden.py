"""Hand-worked cases: band edges, overall index, categories, message decoding and one report."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from aqiflow.functions.scales import CO_SCALE, DEFAULT_SCALES, category, overall_index, subindex
from aqiflow.operators.ingest import ingest_readings
from aqiflow.operators.report import hourly_report

EDGES = {
    "NO2": [(-5, -4), (0, 0), (53, 50), (53.5, 50), (54, 51), (100, 100), (101, 101), (360, 150),
            (361, 151), (649, 200), (650, 201), (1249, 300), (1250, 301), (1649, 400), (1650, 1650)],
    "SO2": [(0, 0), (35, 50), (36, 51), (75, 100), (76, 101), (185, 150), (186, 151), (304, 200),
            (305, 201), (604, 300), (605, 301), (804, 400), (805, 810)],
    "CO": [(0, 0), (4.4, 50), (4.5, 51), (9.4, 100), (9.5, 101), (12.4, 150), (12.5, 151), (15.4, 200),
           (15.5, 301), (30.4, 400), (30.5, 0), (35, 0), (40.4, 0), (40.5, 301), (50, 396)],
    "O3": [(0, 0), (0.054, 50), (0.055, 51), (0.07, 100), (0.071, 101), (0.085, 150), (0.086, 151),
           (0.105, 200), (0.106, 201), (0.2, 300), (0.3, 405)],
}

# After narrowing to float32, only these cases change.
FLOAT_EDGES = {
    "CO": [(9.4, 99), (12.4, 149), (15.4, 199), (30.4, 399), (40.4, 300)],
    "O3": [(0.054, 47), (0.055, 50), (0.07, 97), (0.085, 148), (0.105, 199), (0.106, 200)],
}


@pytest.mark.parametrize("pollutant", list(EDGES))
def test_band_edges_on_doubles(spark, pollutant):
    rows = spark.createDataFrame([(float(x),) for x, _ in EDGES[pollutant]], "x double")
    got = [r[0] for r in rows.select(subindex(F.col("x"), DEFAULT_SCALES[pollutant])).collect()]
    assert got == [y for _, y in EDGES[pollutant]]


@pytest.mark.parametrize("pollutant", list(FLOAT_EDGES))
def test_band_edges_after_float_narrowing(spark, pollutant):
    rows = spark.createDataFrame([(float(x),) for x, _ in FLOAT_EDGES[pollutant]], "x double")
    got = [r[0] for r in rows.select(subindex(F.col("x").cast("float"), DEFAULT_SCALES[pollutant])).collect()]
    assert got == [y for _, y in FLOAT_EDGES[pollutant]]


def test_nan_scores_zero_and_null_stays_null(spark):
    rows = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    assert [r[0] for r in rows.select(subindex(F.col("x"), CO_SCALE)).collect()] == [0, None]


def test_overall_index_counts_null_as_zero(spark):
    cases = [((78, 28, 109, 67), 109), ((None, None, None, None), 0), ((-4, None, -1, -2), 0),
             ((-4, -3, -1, -2), -1)]
    df = spark.createDataFrame([tuple(float(v) if v is not None else None for v in c) for c, _ in cases],
                               "a float, b float, c float, d float")
    got = [r[0] for r in df.select(overall_index(*[F.col(c) for c in "abcd"])).collect()]
    assert got == [v for _, v in cases]


def test_categories_use_open_intervals(spark):
    cases = {1: 1, 49: 1, 52: 2, 99: 2, 102: 3, 149: 3, 152: 4, 199: 4, 202: 5, 249: 5, 252: 6, 1650: 6}
    gaps = [-1, 0, 50, 51, 100, 101, 150, 151, 200, 201, 250, 251]
    values = list(cases) + gaps
    df = spark.createDataFrame([(v,) for v in values], "g int")
    got = [r[0] for r in df.select(category(F.col("g"))).collect()]
    assert got == [cases[v] for v in cases] + [None] * len(gaps)


ARRIVAL = dt.datetime(2024, 1, 15, 18, 5, 30)
MESSAGES = [
    (b'{"deviceId":"s1","CO":1.5,"O3":0.02,"NO2":40,"SO2":10,"humidity":55,"temperature":21.5}',
     "s1", "s1_15012024.120530_1.5_0.02_40.0_10.0_55.0_21.5"),
    (b'{"deviceId":"s1","TIMESTAMP":"2020-01-01T00:00:00Z","CO":2}', "s1", "s1_15012024.120530_2.0_0.0_0.0_0.0_0.0_0.0"),
    (b'{"deviceId":"s1","co":2,"TEMPERATURE":20}', "s1", "s1_15012024.120530_0.0_0.0_0.0_0.0_0.0_0.0"),
    (b'{"deviceId":"s1","CO":"1.5","NO2":7}', "s1", "s1_15012024.120530_0.0_0.0_7.0_0.0_0.0_0.0"),
    (b'{"deviceId":"s1","CO":"NaN","O3":0.0001}', "s1", "s1_15012024.120530_0.0_1.0E-4_0.0_0.0_0.0_0.0"),
    (b'{"CO":1}', None, "1.0_0.0_0.0_0.0_0.0_0.0"),
    (b"not json", None, "0.0_0.0_0.0_0.0_0.0_0.0"),
]


def test_message_decoding_and_fingerprints(spark):
    df = spark.createDataFrame([(b, "2024-01-15 18:05:30") for b, _, _ in MESSAGES],
                               "body binary, t string").select(
        "body", F.col("t").cast("timestamp").alias("enqueued_time"))
    rows = ingest_readings(df).collect()
    assert [r.sensor_id for r in rows] == [s for _, s, _ in MESSAGES]
    assert [r.entry_uid for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for _, _, t in MESSAGES]
    assert rows[0].entry_uid == "b3cc8e424894690c2b5fd2e159a61b0595684a39d33157a4cfb2af39b0c870d2"
    assert all(r.date_time == dt.datetime(2024, 1, 15, 12, 5, 30) for r in rows)


def test_worked_report(spark):
    # Hand-made history of four stations on one day, local wall time.
    day = "2024-01-15 "
    history = [
        ("a", "02:00:00", 45, 0.2, 0, 0, 50, 20), ("a", "02:30:00", 10, 0.02, 500, 10, 50, 20),
        ("a", "12:05:30", 1.5, 0.02, 40, 10, 55, 21.5), ("a", "12:40:00", 2, 0.06, 80, 20, 0, 0),
        ("b", "12:10:00", 35, 0, 0, 0, 60, 20), ("c", "11:55:00", 1, 0.01, 5, 5, 40, 18),
        ("d", "12:20:00", 1, 0.01, 5, 5, 40, 18),
    ]
    schema = ("sensor_id string, t string, data_co float, data_o3 float, data_no2 float, "
              "data_so2 float, humidity float, temp float")
    readings = spark.createDataFrame(
        [(s, day + t, *[float(v) for v in rest]) for s, t, *rest in history], schema
    ).withColumn("date_time", F.col("t").cast("timestamp")).drop("t")
    batch = spark.createDataFrame([(s, day + "12:50:00") for s in "abc"], "sensor_id string, t string") \
        .select("sensor_id", F.col("t").cast("timestamp").alias("date_time"))
    got = {r.sensor_id: r for r in
           hourly_report(readings, dt.datetime(2024, 1, 15, 12, 50), batch=batch, with_category=True).collect()}
    assert set(got) == {"a", "b", "c"}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a.co_aqi, a.so2_aqi, a.no2_aqi, a.o3_aqi, a.general_aqi, a.aqi_range) == (109, 28, 78, 67, 109, 3)
    assert (a.temp_avg, a.humidity_avg) == (10.75, 27.5)
    assert a.measure_window_end == dt.datetime(2024, 1, 15, 12)
    assert a.measure_window_start_1hr == dt.datetime(2024, 1, 15, 11)
    assert a.measure_window_start_8hr == dt.datetime(2024, 1, 15, 4)
    assert a.entry_uid == hashlib.sha256(b"2024-01-15 12:00:00_a_109.0_67.0_78.0_28.0_27.5_10.75").hexdigest()
    assert (b.co_aqi, b.so2_aqi, b.no2_aqi, b.o3_aqi, b.general_aqi, b.aqi_range) == (0, 0, 0, 0, 0, None)
    assert b.entry_uid == hashlib.sha256(b"2024-01-15 12:00:00_b_0.0_0.0_0.0_0.0_60.0_20.0").hexdigest()
    assert (c.measure_window_end, c.co_aqi, c.temp_avg, c.general_aqi) == (None, None, None, 0)
    assert c.entry_uid == hashlib.sha256(b"c").hexdigest()


def test_only_whole_json_objects_decode(spark):
    from aqiflow.functions.payload import SENSOR_PAYLOAD_SCHEMA, decode_body
    from aqiflow.operators.messages import classify_messages
    from aqiflow.session import use_utc

    use_utc(spark)
    good = '{"deviceId":"s1","CO":1.5}'
    bodies = [good, "{'deviceId':'s1','CO':1.5}", good + " trailing", good + good, '{"deviceId":"s1","CO":1,"CO":1.5}', "[1]", "",
              good + ',"x":2', '1,"b":' + good, good + ' , "b":' + good, '{"deviceId":"s1","CO":1.5,"more":{"a":1} , "b":[{}, 2]}']
    rows = spark.createDataFrame([(i, bytearray(b.encode()), "s1") for i, b in enumerate(bodies)],
                                 "i int, body binary, device_id string")
    decoded = rows.select("i", decode_body(F.col("body"), SENSOR_PAYLOAD_SCHEMA).alias("p")).orderBy("i").collect()
    assert [r.p is not None and r.p.CO == 1.5 for r in decoded] == [True, False, False, False, True, False, False, False, False, False, True]
    status = [r.status for r in classify_messages(rows).orderBy("i").collect()]
    assert status == ["ok", "malformed", "malformed", "malformed", "ok"] + ["malformed"] * 5 + ["ok"]
