"""Broker message hygiene: replay removal and payload validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqiflow.functions.payload import body_text, enclosed, is_one_object
from aqiflow.operators.ingest import POSITION_COLUMNS

MESSAGE_COLUMNS = ["partition_id", "sequence_number", "enqueued_time", "device_id", "content_type", "body"]

# Pollutant keys of a station payload (exact case).
POLLUTANT_KEYS = ["CO", "SO2", "O3", "NO2"]

# Variant type names of JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per broker position (partition, sequence number).

    Copies of one position are whole-row copies, so any copy serves.
    Producer retries have new sequence numbers and are all kept.
    """
    return messages.dropDuplicates(POSITION_COLUMNS)


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Payload status of every message, with the raw columns kept.

    ``status`` is the first that applies: ``malformed`` (not valid UTF-8
    JSON with an object at the top), ``no_station`` (``deviceId`` missing,
    null or not a string), ``no_pollutants`` (no pollutant key holds a JSON
    number), else ``ok``.  ``device_mismatch``: the payload names a station
    other than the authenticated sender.
    """
    text = body_text(F.col("body"))
    whole = F.try_parse_json(enclosed(text))
    parsed = F.when(is_one_object(text) & (F.try_variant_get(whole, "$.end", "int") == 1),
                    F.variant_get(whole, "$.b", "variant"))
    v = F.col("_payload")
    is_object = v.isNotNull() & _json_type(v).startswith("OBJECT")
    device = F.try_variant_get(v, "$.deviceId", "string")
    device_is_text = _json_type(F.variant_get(v, "$.deviceId", "variant")) == F.lit("STRING")
    has_number = None
    for key in POLLUTANT_KEYS:
        t = _json_type(F.variant_get(v, f"$.{key}", "variant"))
        cond = F.coalesce(t.rlike(_NUMBER_TYPE), F.lit(False))
        has_number = cond if has_number is None else (has_number | cond)
    station_ok = F.coalesce(device_is_text, F.lit(False))
    status = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("malformed"))
              .when(~station_ok, F.lit("no_station"))
              .when(~has_number, F.lit("no_pollutants"))
              .otherwise(F.lit("ok")))
    mismatch = F.coalesce(station_ok & (device != F.col("device_id")), F.lit(False))
    return (messages.withColumn("_payload", parsed)
            .select(*messages.columns, status.alias("status"), mismatch.alias("device_mismatch")))


def message_quality(messages: DataFrame) -> DataFrame:
    """Daily message quality per sending device (UTC date of arrival).

    ``messages``: every row received, broker replays included; ``replayed``:
    rows beyond the first copy of a broker position; then, over distinct
    positions, the count of each payload status and of payloads naming
    another station than the sender.  Both sides are per-device, per-day
    aggregates (partially aggregated), joined on that key.
    """
    day = F.to_date("enqueued_time").alias("date")
    received = messages.groupBy("device_id", day).agg(F.count(F.lit(1)).alias("messages"))
    # Bodies are classified where they are read; only the findings are shuffled.
    classified = dedup_messages(classify_messages(messages).select(
        *POSITION_COLUMNS, "device_id", "enqueued_time", "status", "device_mismatch"))

    def status_count(name):
        return F.count(F.when(F.col("status") == name, 1)).alias(name)

    distinct = classified.groupBy("device_id", day).agg(
        F.count(F.lit(1)).alias("distinct_messages"),
        status_count("ok"), status_count("malformed"), status_count("no_station"),
        status_count("no_pollutants"),
        F.count(F.when(F.col("device_mismatch"), 1)).alias("device_mismatch"))
    return (received.join(distinct, on=["device_id", "date"], how="left")
            .select("device_id", "date", "messages",
                    (F.col("messages") - F.col("distinct_messages")).alias("replayed"),
                    "ok", "malformed", "no_station", "no_pollutants", "device_mismatch"))
