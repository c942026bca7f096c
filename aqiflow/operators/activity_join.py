"""Range join of each station's last-seen hour with its preceding readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqiflow.functions.timecols import hour_bucket, hours
from aqiflow.operators.activity import station_last_seen
from aqiflow.session import run_dir
from aqiflow.sources.tables import stage

PAIR_COLUMNS = ["sensor_id", "max_timestamp", "max_timestamp_trunc", "entry_uid", "date_time",
                "data_co", "data_o3", "data_no2", "data_so2", "humidity", "temp"]


def trailing_interval_join(readings: DataFrame, span_hours: int = 8, *, materialize: bool = True) -> DataFrame:
    """Pair each station's last-seen hour H with its readings in ``[H - span, H]``.

    The range condition is bucketed by hour: each last-seen row is spread
    over the ``span + 1`` hours it covers and equi-joined on (station,
    hour), so even a station holding a large share of the readings is
    spread over many join keys.  The spread side has one row per station
    and hour.  Stations with no
    partner (and the null station) keep one row with null readings.
    """
    last = stage(station_last_seen(readings), run_dir(readings.sparkSession, "last-seen"))
    spread = (last.filter(F.col("sensor_id").isNotNull())
              .select("*", F.explode(F.sequence(F.col("max_timestamp_trunc") - hours(span_hours),
                                                F.col("max_timestamp_trunc"), hours(1))).alias("bucket")))
    right = readings.select(
        F.col("sensor_id").alias("r_sensor_id"), hour_bucket(F.col("date_time")).alias("r_bucket"),
        *[c for c in readings.columns if c != "sensor_id"])
    pairs = (right.join(spread,
                        (F.col("r_sensor_id") == F.col("sensor_id")) & (F.col("r_bucket") == F.col("bucket")))
             .filter(F.col("date_time").between(F.col("max_timestamp_trunc") - hours(span_hours),
                                                F.col("max_timestamp_trunc")))
             .select(*PAIR_COLUMNS))
    if materialize:
        pairs = pairs.checkpoint()
    unmatched = (last.join(pairs.select("sensor_id").distinct(), on="sensor_id", how="left_anti")
                 .select("sensor_id", "max_timestamp", "max_timestamp_trunc",
                         *[F.lit(None).cast(readings.schema[c].dataType).alias(c)
                           for c in PAIR_COLUMNS[3:]]))
    return pairs.unionByName(unmatched)
