"""Stateful station activity over a readings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqiflow.operators.activity import station_activity

# Lateness a stream of readings tolerates before rows are dropped.
ACTIVITY_WATERMARK = "1 minute"


def stream_station_activity(readings: DataFrame, delay: str = ACTIVITY_WATERMARK) -> DataFrame:
    """Last-seen time per station and tumbling hour.

    The watermark releases an hour's state once it closes; in update mode
    each micro-batch emits the windows it changed, in append mode each
    window once, after it closes.
    """
    return station_activity(readings.filter(F.col("date_time").isNotNull())
                            .withWatermark("date_time", delay))
