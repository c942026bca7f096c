"""Pollution alarms per device, opened by unhealthy air and closed when the air is acceptable again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqiflow.functions.payload import SENSOR_PAYLOAD_SCHEMA, decode_body, json_number_or_null
from aqiflow.functions.scales import CORRECTED_SCALES, subindex
from aqiflow.operators.ingest import POSITION_COLUMNS
from aqiflow.sources.tables import append_batch
from aqiflow.streaming.keyed_table import KeyedTable
from aqiflow.streaming.sinks import BATCH_COLUMN, batch_label

UNHEALTHY_ABOVE = 100

ALARM_COLUMNS = [*POSITION_COLUMNS, "device_id", "opened_at", "closed_at", "messages", "peak_index"]
ALARM_SCHEMA = ("partition_id int, sequence_number long, device_id string, opened_at timestamp, closed_at timestamp, "
                "messages long, peak_index int")


def message_levels(messages: DataFrame) -> DataFrame:
    """device_id, arrival (time and broker position) and air quality index of each message with a pollutant value.

    Messages without a value go after copies are merged: an earlier filter on the
    index would move below the decoding and parse a body for each mention of a field.
    """
    payload = F.col("payload")
    parsed = messages.select("device_id", F.struct("enqueued_time", *POSITION_COLUMNS).alias("arrival"),
                             decode_body(F.col("body"), SENSOR_PAYLOAD_SCHEMA).alias("payload"))
    scores = [subindex(json_number_or_null(payload[name]).cast("float"), scale)
              for name, scale in CORRECTED_SCALES.items()]
    return (parsed.select("device_id", "arrival", F.greatest(*scores).alias("level"))
            .groupBy("device_id", "arrival").agg(F.max("level").alias("level")).filter("level is not null"))


def _join_until_closed(spans: DataFrame, *within: str) -> DataFrame:
    """Join each device's successive spans up to the next one that closes."""
    earlier = (Window.partitionBy("device_id", *within).orderBy("arrival")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("closed_before", F.count("closed_at").over(earlier))
            .groupBy("device_id", *within, "closed_before")
            .agg(F.min("arrival").alias("arrival"), F.min("opened").alias("opened"),
                 F.max("closed_at").alias("closed_at"), F.sum("messages").alias("messages"),
                 F.max("peak_index").alias("peak_index")))


def find_alarms(levels: DataFrame, still_open: DataFrame | None = None) -> DataFrame:
    """Alarms of the messages in ``levels``, continuing those ``still_open`` from earlier ones.

    Messages are first joined within each hour, so what a busy device leaves
    to order over its whole time is a few spans an hour.
    """
    unhealthy = F.col("level") > UNHEALTHY_ABOVE
    spans = levels.select(
        "device_id", "arrival", F.date_trunc("hour", "arrival.enqueued_time").alias("hour"),
        F.when(unhealthy, F.col("arrival")).alias("opened"),
        F.when(~unhealthy, F.col("arrival.enqueued_time")).alias("closed_at"),
        unhealthy.cast("long").alias("messages"), F.when(unhealthy, F.col("level")).alias("peak_index"))
    # Acceptable air matters only where it may end an alarm from before the hour.
    spans = (_join_until_closed(spans, "hour").filter("messages > 0 or closed_before = 0")
             .drop("hour", "closed_before"))
    if still_open is not None:
        spans = spans.unionByName(still_open.select(
            "device_id", F.struct(F.col("opened_at").alias("enqueued_time"), *POSITION_COLUMNS).alias("arrival"),
            "closed_at", "messages", "peak_index").withColumn("opened", F.col("arrival")))
    return (_join_until_closed(spans).filter("messages > 0")
            .select("opened.partition_id", "opened.sequence_number", "device_id",
                    F.col("opened.enqueued_time").alias("opened_at"), "closed_at", "messages", "peak_index"))


def alarm_writer(spark: SparkSession, alarms: KeyedTable, work: str, checkpoint: str):
    """``foreachBatch`` function: alarms that a micro-batch opens, prolongs or closes, written to ``alarms``.

    ``work``/devices holds, per micro-batch, each device's last arrival and its
    open alarm.  A batch reads only what its predecessor left there, so its cost
    does not grow with the stream's age, and a retried batch starts from the same
    state.  Batches come in arrival order; whatever does not arrive after its
    device's last message is a replay.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(checkpoint, batch_id)
        levels, devices = message_levels(batch), None
        if batch_id > 0:
            devices = spark.read.parquet(f"{work}/devices/{BATCH_COLUMN}={batch_label(checkpoint, batch_id - 1)}")
            last = devices.select(F.col("device_id").alias("known"), "last_arrival")
            levels = (levels.join(last, F.col("device_id").eqNullSafe(F.col("known")), "left")
                      .filter("last_arrival is null or arrival > last_arrival").drop("known", "last_arrival"))
        levels = levels.persist()
        try:
            still_open = None if devices is None else devices.filter("alarm is not null").select("alarm.*")
            alarms.write(find_alarms(levels, still_open), batch_id)
            open_now = alarms.changes(batch_id).filter("closed_at is null")
            seen = levels.select("device_id", F.col("arrival").alias("last_arrival"))
            if devices is not None:
                seen = seen.union(devices.select("device_id", "last_arrival"))
            state = seen.select("*", F.lit(None).cast(open_now.select(F.struct(*ALARM_COLUMNS)).schema[0].dataType)
                                .alias("alarm"))
            state = state.union(open_now.select("device_id", F.lit(None), F.struct(*ALARM_COLUMNS)))
            append_batch(state.groupBy("device_id").agg(F.max("last_arrival").alias("last_arrival"),
                                                        F.max("alarm").alias("alarm")),
                         f"{work}/devices", label, column=BATCH_COLUMN)
        finally:
            levels.unpersist()
    return write
