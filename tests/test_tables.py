"""Table writes: published merges, tables kept by streams, and date-partitioned rewrites."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aqiflow.operators.report import report_backfill
from aqiflow.plans import batch
from aqiflow.sources.published import PublishedTable
from aqiflow.sources.tables import write_partitioned
from aqiflow.streaming.keyed_table import KeyedTable
from tests.compare import assert_same_rows, spark_pandas


def test_upsert_equals_backfill_over_the_ranges(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = batch.report_backfill_upsert(spark, data_dir)
    lo, hi = batch.UPSERT_RANGES[0][0], batch.UPSERT_RANGES[1][1]
    expected = report_backfill(batch.read_readings(spark, data_dir)).filter(
        (F.col("measure_window_end") >= F.lit(lo)) & (F.col("measure_window_end") < F.lit(hi)))
    assert_same_rows(spark_pandas(got), spark_pandas(expected))


def published(spark, rows=()):
    table = PublishedTable(spark, tempfile.mkdtemp(prefix="published-") + "/t", "k string, v int, at timestamp", ["k"], "at")
    if rows:
        table.merge(dated(spark, rows))
    return table


def dated(spark, rows):
    return spark.createDataFrame([(k, v, dt.datetime(2024, 3, day)) for k, v, day in rows], "k string, v int, at timestamp")


def content(table):
    return sorted((r.k, r.v, r["at"].day) for r in table.read().collect())


def test_merge_replaces_keys_and_keeps_other_rows(spark):
    table = published(spark)
    assert not table.exists() and content(table) == []
    table.merge(dated(spark, [("a", 1, 1), ("b", 1, 1), ("c", 1, 2)]))
    for _ in range(2):
        table.merge(dated(spark, [("b", 2, 1), ("e", 2, 1)]))
    assert content(table) == [("a", 1, 1), ("b", 2, 1), ("c", 1, 2), ("e", 2, 1)]
    table.merge(table.read().filter("k = 'c'").withColumn("v", F.lit(7)))
    table.merge(dated(spark, [("x", 0, 1)]).limit(0))
    assert content(table) == [("a", 1, 1), ("b", 2, 1), ("c", 7, 2), ("e", 2, 1)]


def test_an_interrupted_merge_shows_the_old_table(spark, monkeypatch):
    table = published(spark, [("a", 1, 1), ("b", 1, 2)])
    change = dated(spark, [("a", 2, 1), ("b", 2, 2)])

    def stop(*_):
        raise OSError("stopped after the partitions were written")
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(table, "_publish", stop)
        table.merge(change)
    assert content(table) == [("a", 1, 1), ("b", 1, 2)]
    # A version whose writing was cut short does not count either.
    spark.createDataFrame([("2024-03-01", "nowhere")], "date string, folder string").write.parquet(
        f"{table.path}/versions/{2:012d}")
    os.remove(f"{table.path}/versions/{2:012d}/_SUCCESS")
    assert content(table) == [("a", 1, 1), ("b", 1, 2)]
    table.merge(change)
    assert content(table) == [("a", 2, 1), ("b", 2, 2)]


def test_revised_reports_equal_a_new_backfill(spark, data_root):
    for scale in ("sf0.01", "odd"):
        data_dir, root = f"{data_root}/{scale}", tempfile.mkdtemp(prefix="revise-")
        old = {(r.sensor_id, r.measure_window_end): r for r in batch.report_backfill(spark, data_dir, table=f"{root}/t").collect()}
        job = {"table": f"{root}/t", "refills": f"{root}/refills"}
        changes = batch.revise_published_reports(spark, data_dir, **job).collect()
        held = batch.refill_lost_readings(spark, data_dir, refills=f"{root}/refills", run="again")
        expected = report_backfill(held.drop("refilled"))
        assert_same_rows(spark_pandas(batch.report_table(spark, f"{root}/t").read()), spark_pandas(expected))
        differing = {(r.sensor_id, r.measure_window_end): r for r in expected.collect()}
        differing = {k: r for k, r in differing.items() if old.get(k) != r}
        assert len(changes) == len(differing) > 0
        for c in changes:
            before = old.get((c.sensor_id, c.measure_window_end))
            assert c.change == ("revised" if before else "added")
            assert c.old_general_aqi == (before and before.general_aqi)
        assert batch.revise_published_reports(spark, data_dir, **job).count() == 0


def test_keyed_table_reads_few_folders_and_survives_a_cut_fold(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(spark, path, "k int, v int", ["k"], fold_every=4)
    sums = KeyedTable(spark, path + "/sums", "k int, v long", ["k"], fold_every=4,
                      merge=lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v")))
    for i in range(11):
        for _ in range(1 + i % 2):  # some batches are retried
            table.write(spark.createDataFrame([(i % 3, i), (9, -i)], "k int, v int"), i)
            sums.write(spark.createDataFrame([(i % 3, i), (9, 1)], "k int, v long"), i)
    newest = {0: 9, 1: 10, 2: 8, 9: -10}
    assert dict(table.read().collect()) == newest and len(table.folders()) == 4
    assert dict(sums.read().collect()) == {0: 18, 1: 22, 2: 15, 9: 11}
    assert dict(table.read(upto=5).collect()) == {0: 3, 1: 4, 2: 5, 9: -5}
    os.remove(f"{path}/snapshots/{7:012d}/_SUCCESS")  # as if folding had been cut short
    assert dict(table.read().collect()) == newest and len(table.folders()) == 8


def test_date_partitions_rewrite_only_dates_written(spark):
    path = tempfile.mkdtemp(prefix="dates-") + "/t"
    schema = "v int, date date"
    day = dt.date(2024, 3, 1)
    write_partitioned(spark.createDataFrame([(1, day), (2, day + dt.timedelta(days=1))], schema), path, ["date"])
    write_partitioned(spark.createDataFrame([(3, day)], schema), path, ["date"])
    write_partitioned(spark.createDataFrame([(3, day)], schema), path, ["date"])
    rows = sorted((r.v, r.date) for r in spark.read.parquet(path).collect())
    assert rows == [(2, day + dt.timedelta(days=1)), (3, day)]
