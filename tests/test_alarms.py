"""Pollution alarms against a message-by-message model, in one batch and across a restart."""

import pytest

from aqiflow.plans import streams
from aqiflow.streaming.alarms import ALARM_COLUMNS, message_levels
from tests import brute
from tests.compare import assert_same_rows, spark_pandas
from tests.test_brute_force import frame, load
from tests.test_streaming import a_quarter, run_with_restart


def expected_alarms(messages):
    distinct = {(m["enqueued_time"], m["partition_id"], m["sequence_number"]): m for m in messages}
    alarms, open_alarms = [], {}
    for (time, partition, number), m in sorted(distinct.items()):
        reading = brute.ingest([m], fill_zero=False)[0]
        scores = [brute.score(name, reading[column], corrected=True)
                  for column, name in brute.MEASURES if name in brute.SCALES and reading[column] is not None]
        if not scores:
            continue
        alarm = open_alarms.get(m["device_id"])
        if max(scores) > 100:
            if alarm is None:
                alarm = open_alarms[m["device_id"]] = {
                    "partition_id": partition, "sequence_number": number, "device_id": m["device_id"],
                    "opened_at": time, "closed_at": None, "messages": 0, "peak_index": 0}
                alarms.append(alarm)
            alarm["messages"] += 1
            alarm["peak_index"] = max(alarm["peak_index"], *scores)
        elif alarm is not None:
            open_alarms.pop(m["device_id"])["closed_at"] = time
    return frame(alarms, ALARM_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alarms_of_one_batch(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = expected_alarms(load(data_dir, "sensor_messages"))
    assert expected.messages.max() > 1
    assert_same_rows(spark_pandas(streams.stream_pollution_alarms(spark, data_dir)), expected)


def test_alarms_survive_a_restart(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = run_with_restart(streams.stream_pollution_alarms, spark, data_dir, "sensor_messages",
                           **a_quarter(spark, data_dir))
    assert_same_rows(spark_pandas(got), expected_alarms(load(data_dir, "sensor_messages")))


def test_bodies_are_decoded_once(spark, data_root):
    levels = message_levels(spark.read.parquet(f"{data_root}/sf0.001/sensor_messages.parquet"))
    # One parse for the fields and one for the closing mark, not one for each band of each scale.
    assert levels._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 2
