"""Audits of the stored readings: fingerprint checks and collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqiflow.functions.fingerprint import READING_HASH_MEASURES, reading_uid


def verify_reading_uids(readings: DataFrame) -> DataFrame:
    """One row: rows, rows whose stored fingerprint differs from a recomputed one, rows with no station."""
    recomputed = reading_uid(F.col("sensor_id"), F.col("date_time"),
                             [F.col(c) for c in READING_HASH_MEASURES])
    differs = ~F.col("entry_uid").eqNullSafe(recomputed)
    return readings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(differs, 1)).alias("mismatched"),
        F.count(F.when(F.col("sensor_id").isNull(), 1)).alias("null_station"))


def reading_uid_collisions(readings: DataFrame) -> DataFrame:
    """Fingerprints held by several rows, split into whole-row repeats and distinct readings.

    Whole rows are counted first (one shuffle on the full row, partially
    aggregated), then folded per fingerprint, so no fingerprint's rows are
    ever collected together.
    """
    whole = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_uid = whole.groupBy("entry_uid").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("date_time").alias("distinct_times"),
        F.count(F.lit(1)).alias("distinct_rows"))
    return (per_uid.filter(F.col("rows") > 1)
            .select("entry_uid", F.col("rows").cast("long").alias("rows"),
                    F.col("distinct_times").cast("long").alias("distinct_times"),
                    (F.col("rows") - F.col("distinct_rows")).cast("long").alias("whole_repeats")))
