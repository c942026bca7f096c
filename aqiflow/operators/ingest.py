"""From broker messages to stored readings.

Every function here is a projection: no shuffle, no state, so it runs the
same on a static DataFrame and on a stream, and scales with the number of
input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqiflow.functions.fingerprint import reading_uid
from aqiflow.functions.payload import (
    SENSOR_PAYLOAD_SCHEMA,
    TURBINE_PAYLOAD_SCHEMA,
    decode_body,
    json_number_or_null,
)
from aqiflow.functions.timecols import LOCAL_ZONE, parse_device_time, to_local_time

# Stored readings table, in column order.
READING_COLUMNS = ["sensor_id", "entry_uid", "date_time", "data_co", "data_o3",
                   "data_no2", "data_so2", "humidity", "temp"]

# Stored measure -> payload key.
MEASURE_KEYS = {"data_co": "CO", "data_o3": "O3", "data_no2": "NO2", "data_so2": "SO2",
                "temp": "temperature", "humidity": "humidity"}

# Broker position of a message.
POSITION_COLUMNS = ["partition_id", "sequence_number"]

TURBINE_COLUMNS = ["timestamp", "deviceId", "temperature", "humidity", "windspeed",
                   "winddirection", "rpm", "angle", "date"]


def _measure(value: Column, fill_zero: bool) -> Column:
    as_float = json_number_or_null(value).cast("float")
    if fill_zero:
        return F.coalesce(as_float, F.lit(0.0).cast("float"))
    return as_float


def ingest_readings(messages: DataFrame, *, clock: str = "arrival", fill_zero: bool = True,
                    zone: str = LOCAL_ZONE, keep_position: bool = False) -> DataFrame:
    """Typed, fingerprinted readings, one per message.

    ``clock``: ``"arrival"`` stamps the broker arrival time (``enqueued_time``)
    as local wall time; ``"device"`` uses the payload's own ``TIMESTAMP``
    (null when missing or unreadable; no clock is corrected).
    ``fill_zero``: missing, null, non-numeric and NaN measures become 0, as
    the stored table holds them; with ``False`` they stay null, so they
    cannot drag averages down.  A body that is not a JSON object gives a
    null station and no measures.
    ``keep_position``: also return the broker position columns first.
    """
    # Parse once into a struct column; fields are read from it in the next projection.
    parsed = messages.select(
        *[F.col(c) for c in (POSITION_COLUMNS if keep_position else [])],
        F.col("enqueued_time"),
        decode_body(F.col("body"), SENSOR_PAYLOAD_SCHEMA).alias("payload"))
    payload = F.col("payload")
    if clock == "arrival":
        date_time = to_local_time(F.col("enqueued_time"), zone)
    elif clock == "device":
        date_time = to_local_time(parse_device_time(payload["TIMESTAMP"]), zone)
    else:
        raise ValueError(f"unknown clock {clock!r}")

    decoded = parsed.select(
        *[F.col(c) for c in (POSITION_COLUMNS if keep_position else [])],
        payload["deviceId"].alias("sensor_id"),
        date_time.alias("date_time"),
        *[_measure(payload[key], fill_zero).alias(name) for name, key in MEASURE_KEYS.items()],
    )
    uid = reading_uid(F.col("sensor_id"), F.col("date_time"),
                      [F.col(c) for c in ["data_co", "data_o3", "data_no2", "data_so2", "humidity", "temp"]])
    return decoded.select(
        *[F.col(c) for c in (POSITION_COLUMNS if keep_position else [])],
        "sensor_id", uid.alias("entry_uid"), "date_time",
        "data_co", "data_o3", "data_no2", "data_so2", "humidity", "temp",
    )


def decode_turbine_messages(messages: DataFrame) -> DataFrame:
    """Flattened wind-turbine payloads plus the UTC calendar ``date`` of their clock.

    Numeric fields keep JSON numbers only; text fields keep the value verbatim.
    """
    parsed = messages.select(decode_body(F.col("body"), TURBINE_PAYLOAD_SCHEMA).alias("payload"))
    payload = F.col("payload")
    ts = parse_device_time(payload["timestamp"])
    numbers = ["temperature", "humidity", "windspeed", "rpm", "angle"]
    decoded = parsed.select(
        ts.alias("timestamp"),
        payload["deviceId"].alias("deviceId"),
        *[json_number_or_null(payload[c]).alias(c) for c in numbers],
        payload["winddirection"].alias("winddirection"),
    )
    return decoded.select(
        "timestamp", "deviceId", "temperature", "humidity", "windspeed", "winddirection",
        "rpm", "angle", F.to_date("timestamp").alias("date"))
