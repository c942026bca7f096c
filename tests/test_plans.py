"""Physical plans: no Python evaluation, pushed lookback filters, shuffle-free ingest."""

import datetime as dt

import pytest

from aqiflow.operators import hourly, ingest
from aqiflow.plans import batch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [batch.latest_reading, batch.trailing_interval_join, batch.hourly_rollup_all,
              batch.score_with_scales, batch.score_long_measures, batch.report_backfill_trailing_8h,
              batch.report_replay_per_trigger, batch.ingest_readings_keep_nulls,
              batch.validate_messages, batch.station_hour_index]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_lookback_reaches_the_scan(spark, data_root):
    readings = batch.read_readings(spark, f"{data_root}/sf0.001")
    plan = plan_of(hourly.station_hour_index(readings, dt.datetime(2024, 3, 14, 23, 50)))
    assert "PushedFilters: [IsNotNull(date_time), GreaterThan(date_time," in plan
    assert "LessThanOrEqual(date_time," in plan


def test_ingest_is_a_projection(spark, data_root):
    messages = spark.read.parquet(f"{data_root}/sf0.001/sensor_messages.parquet")
    plan = plan_of(ingest.ingest_readings(messages))
    assert "Exchange" not in plan and "Sort" not in plan


def test_backfill_shuffles_twice_and_never_sorts_globally(spark, data_root):
    plan = plan_of(batch.report_backfill_corrected_co(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "rangepartitioning" not in plan
