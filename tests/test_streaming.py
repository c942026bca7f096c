"""Streaming jobs against their batch counterparts, across micro-batches and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aqiflow.operators.activity import station_activity
from aqiflow.operators.ingest import decode_turbine_messages, ingest_readings
from aqiflow.operators.messages import dedup_messages
from aqiflow.operators.report import hourly_report, report_backfill, trigger_batch
from aqiflow.plans import streams
from aqiflow.sources.broker import stream_from_broker
from aqiflow.streaming.readings import start_file_sink
from aqiflow.streaming.sinks import run_to_end
from tests.compare import assert_same_rows, spark_pandas

N_FILES = 6


def land_files(data_dir, name, n_files=N_FILES):
    """Split a message table into files in arrival order; return (folder, file paths)."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    folder = tempfile.mkdtemp(prefix="landed-")
    step = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return folder, paths


def staged_source(paths, upto):
    """A source folder holding the first ``upto`` landed files (same mtimes)."""
    folder = tempfile.mkdtemp(prefix="source-")
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        os.link(p, target)
    return folder


def add_files(folder, paths, upto):
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def run_with_restart(job, spark, data_dir, name, **kw):
    """Run over half the files, stop, add the rest and resume from the checkpoint."""
    _, paths = land_files(data_dir, name)
    source = staged_source(paths, N_FILES // 2)
    work = tempfile.mkdtemp(prefix="work-")
    kw = kw or {"max_files_per_trigger": 1}
    job(spark, data_dir, source=source, work=work, **kw)
    add_files(source, paths, N_FILES)
    return job(spark, data_dir, source=source, work=work, **kw)


def a_quarter(spark, data_dir):
    """Micro-batches of a quarter of the station messages, in order of their arrival."""
    return {"per_batch": -(-messages_of(spark, data_dir).count() // 4)}


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(params=["sf0.001", "sf0.01"])
def ordered_dir(request, data_root):
    """Tables whose messages are in arrival order, as the watermark-based jobs assume."""
    return f"{data_root}/{request.param}"


def messages_of(spark, data_dir, name="sensor_messages"):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def test_stream_ingest_equals_batch_ingest(spark, data_dir):
    got = run_with_restart(streams.stream_ingest_readings, spark, data_dir, "sensor_messages")
    expected = ingest_readings(messages_of(spark, data_dir))
    assert_same_rows(spark_pandas(got), spark_pandas(expected))


def test_stream_dedup_equals_batch_dedup(spark, data_dir):
    got = run_with_restart(streams.stream_dedup_messages, spark, data_dir, "sensor_messages")
    expected = dedup_messages(messages_of(spark, data_dir))
    assert_same_rows(spark_pandas(got), spark_pandas(expected))


def test_stream_activity_equals_batch_activity(spark, ordered_dir):
    got = run_with_restart(streams.stream_station_activity, spark, ordered_dir, "sensor_messages",
                           **a_quarter(spark, ordered_dir))
    expected = station_activity(ingest_readings(messages_of(spark, ordered_dir)))
    assert_same_rows(spark_pandas(got), spark_pandas(expected.select(*got.columns)))


def test_order_of_landing_does_not_matter(spark, data_root):
    """Tables in any row order give the same in four micro-batches as in one."""
    data_dir = f"{data_root}/odd"
    small = a_quarter(spark, data_dir)
    messages = messages_of(spark, data_dir)
    expected = {streams.stream_station_activity: station_activity(ingest_readings(messages)),
                streams.stream_pollution_alarms: streams.stream_pollution_alarms(spark, data_dir),
                streams.closed_hour_reports: report_backfill(ingest_readings(dedup_messages(messages)))}
    for job, rows in expected.items():
        work = tempfile.mkdtemp(prefix="work-")
        more = {"end_of_input": True} if job is streams.closed_hour_reports else {}
        got = job(spark, data_dir, work=work, **small, **more)
        assert len(os.listdir(f"{work}/backlog/admitted")) >= 4
        assert_same_rows(spark_pandas(got), spark_pandas(rows.select(*got.columns)))


def test_stream_turbine_files_equal_batch_decode(spark, data_dir):
    got = run_with_restart(streams.stream_turbine_to_files, spark, data_dir, "turbine_messages")
    expected = decode_turbine_messages(messages_of(spark, data_dir, "turbine_messages"))
    assert_same_rows(spark_pandas(got), spark_pandas(expected))


def test_idempotent_append_stores_each_message_once(spark, data_dir):
    _, paths = land_files(data_dir, "sensor_messages")
    source = staged_source(paths, N_FILES)
    table = tempfile.mkdtemp(prefix="table-") + "/readings"
    first = spark_pandas(streams.idempotent_readings_append(
        spark, data_dir, source=source, work=tempfile.mkdtemp(prefix="work-"), table=table,
        max_files_per_trigger=1))
    expected = spark_pandas(ingest_readings(dedup_messages(messages_of(spark, data_dir)), keep_position=True))
    assert_same_rows(first, expected)
    # A rerun over the same input with a fresh checkpoint and other batch sizes adds nothing.
    again = spark_pandas(streams.idempotent_readings_append(
        spark, data_dir, source=source, work=tempfile.mkdtemp(prefix="work-"), table=table,
        max_files_per_trigger=4))
    assert_same_rows(again, expected)


def test_append_leaves_stored_rows_alone(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    table = tempfile.mkdtemp(prefix="table-") + "/readings"
    stored = spark.read.parquet(f"{data_dir}/readings_history.parquet")
    stored.write.parquet(table)
    got = streams.idempotent_readings_append(spark, data_dir, table=table)
    assert_same_rows(spark_pandas(got.filter("partition_id is null").select(*stored.columns)), spark_pandas(stored))
    assert got.filter("partition_id is not null").count() == dedup_messages(messages_of(spark, data_dir)).count()


def test_closed_hour_report_equals_backfill(spark, ordered_dir):
    """Stopped midway with open hours, then resumed to the end; afterwards new input is refused."""
    _, paths = land_files(ordered_dir, "sensor_messages")
    source, work = staged_source(paths, N_FILES // 2), tempfile.mkdtemp(prefix="work-")
    job = {"source": source, "work": work, **a_quarter(spark, ordered_dir)}
    before = streams.closed_hour_reports(spark, ordered_dir, **job).count()
    add_files(source, paths, N_FILES - 1)
    streams.closed_hour_reports(spark, ordered_dir, **job, end_of_input=False)
    add_files(source, paths, N_FILES)
    got = spark_pandas(streams.closed_hour_reports(spark, ordered_dir, **job, end_of_input=True))
    expected = report_backfill(ingest_readings(dedup_messages(messages_of(spark, ordered_dir))))
    assert 0 < before < len(got)
    assert_same_rows(got, spark_pandas(expected))
    extra = messages_of(spark, ordered_dir).limit(1).withColumn("sequence_number", F.lit(-1).cast("long"))
    extra.write.mode("append").parquet(source)
    with pytest.raises(StreamingQueryException, match="after the input was closed"):
        streams.closed_hour_reports(spark, ordered_dir, **job)


@pytest.mark.parametrize("store", [False, True])
def test_scheduled_reports_equal_single_reports(spark, data_root, store):
    data_dir = f"{data_root}/sf0.001"
    history = spark.read.parquet(f"{data_dir}/readings_history.parquet")
    arrived = ingest_readings(messages_of(spark, data_dir))
    job = streams.stream_ingest_and_report if store else streams.stream_scheduled_report
    got = spark_pandas(job(spark, data_dir))
    times = sorted(set(got["as_of"]))
    assert len(times) > 100
    for as_of in times[5::80]:
        as_of = as_of.to_pydatetime()
        expected = hourly_report(history.unionByName(arrived) if store else history, as_of,
                                 batch=trigger_batch(arrived, as_of))
        assert_same_rows(got[got["as_of"] == as_of].drop(columns="as_of"), spark_pandas(expected), rel=1e-9)


def test_report_updates_equal_backfill_over_stored_and_streamed(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    streamed = ingest_readings(messages_of(spark, data_dir))
    both = spark.read.parquet(f"{data_dir}/readings_history.parquet").unionByName(streamed)
    # Rows of hours that no streamed reading reaches are not the stream's to write.
    reached = (streamed.select("sensor_id", F.explode(F.sequence(F.lit(0), F.lit(10))).alias("h"), "date_time")
               .select("sensor_id", (F.date_trunc("hour", "date_time") + F.make_dt_interval(hours=F.col("h")))
                       .alias("measure_window_end")).distinct())
    rows = report_backfill(both)
    expected = rows.join(reached, ["sensor_id", "measure_window_end"], "left_semi").select(*rows.columns)
    got = streams.stream_report_updates(spark, data_dir, **a_quarter(spark, data_dir))
    assert_same_rows(spark_pandas(got), spark_pandas(expected))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rolling_report_follows_the_hour(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    hours = ingest_readings(messages_of(spark, data_dir)).select(
        F.date_trunc("hour", "date_time").alias("hour_start"), "sensor_id").distinct()
    index = report_backfill(spark.read.parquet(f"{data_dir}/readings_history.parquet"))
    expected = {(r.hour_start, r.sensor_id): None for r in hours.collect()}
    expected |= {(r.measure_window_end, r.sensor_id): tuple(r) for r in index.collect()
                 if (r.measure_window_end, r.sensor_id) in expected}
    job, small = streams.stream_live_report_rolling, a_quarter(spark, data_dir)
    if scale == "odd":  # rows in no order, which must have landed before the stream can sort them
        got = job(spark, data_dir, **small).collect()
    else:
        got = run_with_restart(job, spark, data_dir, "sensor_messages", **small).collect()
    assert len(got) == len(expected)
    for row in got:
        rest, want = tuple(row)[1:], expected[row.hour_start, row.sensor_id]
        if want is None:  # no stored readings: only the station, an index of 0 and a fingerprint
            assert rest[:7] == (None,) * 7 and rest[7] == 0 and rest[8:10] == (None, None)
        else:
            assert rest == want


def test_a_silent_partition_holds_no_hour_open(spark, data_root):
    """Made for the test: broker partition 0 delivers nothing after its first day."""
    data_dir, source = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="source-")
    messages = messages_of(spark, data_dir).filter("partition_id <> 0 or enqueued_time < '2024-03-02'")
    messages.write.mode("append").parquet(source)
    got = streams.closed_hour_reports(spark, data_dir, source=source, **a_quarter(spark, data_dir))
    expected = report_backfill(ingest_readings(dedup_messages(messages)))
    last = expected.agg(F.max("measure_window_end")).first()[0]
    assert_same_rows(spark_pandas(got), spark_pandas(expected.filter(F.col("measure_window_end") < last)))


def test_live_report_matches_hourly_report_rules(spark, ordered_dir):
    from tests import brute
    from tests.test_brute_force import REPORT_COLUMNS, frame, load

    history = load(ordered_dir, "readings_history")
    as_of = max(r["date_time"] for r in history)
    h0 = brute._trunc(as_of)
    streamed = brute.ingest(load(ordered_dir, "sensor_messages"))
    active = {r["sensor_id"] for r in streamed if brute._trunc(r["date_time"]) == h0}
    by_station = brute._by_station(history)
    expected = []
    for sid in active:
        rows = [r for r in by_station.get(sid, []) if h0 - 10 * brute.HOUR < r["date_time"] <= as_of]
        hour_rows = [r for r in rows if r["date_time"] >= h0]
        if sid is None or not hour_rows:
            expected.append(brute.finish(sid, None, {"co": None, "so2": None, "no2": None, "o3": None},
                                         None, None))
        else:
            expected.append(brute.report_row(sid, h0, hour_rows, rows))
    got = run_with_restart(streams.stream_live_report, spark, ordered_dir, "sensor_messages")
    assert_same_rows(spark_pandas(got), frame(expected, REPORT_COLUMNS))


def test_broker_messages_become_readings(spark):
    """Spark's built-in row generator stands in for a broker; its messages are made up for the test."""
    work = tempfile.mkdtemp(prefix="broker-")
    body = "encode(to_json(named_struct('deviceId', concat('st-', value % 3), 'CO', value / 4)), 'UTF-8')"
    columns = {"partition_id": "0", "sequence_number": "value", "enqueued_time": "timestamp", "body": body}
    messages = stream_from_broker(spark, "rate-micro-batch", {"rowsPerBatch": "30", "startTimestamp": "1700000000000"}, columns)
    run_to_end(start_file_sink(ingest_readings(messages, keep_position=True), f"{work}/readings", f"{work}/checkpoint"))
    rows = spark.read.parquet(f"{work}/readings").orderBy("sequence_number").collect()
    assert len(rows) >= 30
    assert [(r.sequence_number, r.sensor_id, r.data_co) for r in rows] == [(i, f"st-{i % 3}", i / 4) for i in range(len(rows))]


def test_late_device_times_are_dropped(spark, data_root):
    """Made-up messages, one per batch; the fourth is behind the watermark, and the last hour stays open."""
    data_dir, source = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="source-")
    row = pq.read_table(f"{data_dir}/sensor_messages.parquet").slice(0, 1)
    body = row.schema.get_field_index("body")
    for i, time in enumerate(["10:10", "11:30", "11:31", "10:20", "12:05"]):
        text = f'{{"deviceId":"a","TIMESTAMP":"2024-03-02T{time}:00Z"}}'
        path = os.path.join(source, f"part-{i}.parquet")
        pq.write_table(row.set_column(body, row.schema.field("body"), [[text.encode()]]), path)
        os.utime(path, (1_700_000_000 + i * 10,) * 2)
    got = streams.late_device_time_activity(spark, data_dir, source=source, max_files_per_trigger=1)
    seen = sorted(r["t"] for r in got.select(F.date_format("max_date_time", "HH:mm").alias("t")).collect())
    assert seen == ["04:10", "05:31"]  # local time, six hours behind
