"""SHA-256 fingerprints of readings and report rows.

Each fingerprint hashes the '_'-joined text of its fields, skipping nulls.
Numbers appear in Spark's own text form (``40.0``, ``1.0E-4``): the
shortest decimal that reads back to the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures in the order they are hashed.
READING_HASH_MEASURES = ["data_co", "data_o3", "data_no2", "data_so2", "humidity", "temp"]

# Report fields in the order they are hashed, after the window end.
REPORT_HASH_FIELDS = ["sensor_id", "co_aqi", "o3_aqi", "no2_aqi", "so2_aqi",
                      "humidity_avg", "temp_avg"]


def reading_key(sensor_id: Column, date_time: Column) -> Column:
    """Station and time to the second, ``<station>_ddMMyyyy.HHmmss``; null if either is null."""
    return F.concat(sensor_id, F.lit("_"), F.date_format(date_time, "ddMMyyyy.HHmmss"))


def reading_uid(sensor_id: Column, date_time: Column, measures: list[Column]) -> Column:
    """Fingerprint of a reading: its key, then the six measures."""
    return F.sha2(F.concat_ws("_", reading_key(sensor_id, date_time), *measures), 256)


def report_uid(window_end: Column, fields: list[Column]) -> Column:
    """Fingerprint of a report row: window end as ``yyyy-MM-dd HH:mm:ss``, then ``fields``."""
    return F.sha2(F.concat_ws("_", F.date_format(window_end, "yyyy-MM-dd HH:mm:ss"), *fields), 256)
