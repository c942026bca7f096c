"""What lies behind pollution: how many readings support an unhealthy hour, and which wind brought it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqiflow.functions.payload import SENSOR_PAYLOAD_SCHEMA, TURBINE_PAYLOAD_SCHEMA, decode_body, json_number_or_null
from aqiflow.functions.scales import CORRECTED_SCALES, subindex
from aqiflow.functions.timecols import hour_bucket, parse_device_time
from aqiflow.operators.hourly import LOOKBACK_HOURS
from aqiflow.operators.ingest import POSITION_COLUMNS, READING_COLUMNS
from aqiflow.operators.report import report_backfill

UNHEALTHY_ABOVE = 100

COMPASS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def _unhealthy(column: str, pollutant: str) -> Column:
    return F.coalesce(subindex(F.col(column), CORRECTED_SCALES[pollutant]) > UNHEALTHY_ABOVE, F.lit(False))


def unhealthy_hours(readings: DataFrame) -> DataFrame:
    """Station-hours with an index above 100, and how many distinct readings alone would make them so.

    NO2 and SO2 count in their own hour, CO and O3 also in the ten after it.
    Only readings with an unhealthy value are spread over hours, and they are
    counted per hour and way of counting before, so that a station that is
    unhealthy all day costs a few rows an hour.
    """
    own = _unhealthy("data_no2", "NO2") | _unhealthy("data_so2", "SO2")
    lasting = _unhealthy("data_co", "CO") | _unhealthy("data_o3", "O3")
    hour = hour_bucket(F.col("date_time"))
    spikes = (readings.filter(F.col("sensor_id").isNotNull()).filter(own | lasting).select(*READING_COLUMNS).distinct()
              .groupBy("sensor_id", hour.alias("hour"), lasting.alias("lasting"), (F.col("date_time") == hour).alias("on_hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    # A reading exactly on the hour is one hour sooner out of the lookback, whose start is exclusive.
    reach = F.when(~F.col("lasting"), 0).when(F.col("on_hour"), LOOKBACK_HOURS - 1).otherwise(LOOKBACK_HOURS)
    support = (spikes.select("sensor_id", "hour", "n", F.explode(F.sequence(F.lit(0), reach)).alias("later"))
               .groupBy("sensor_id", (F.col("hour") + F.make_dt_interval(hours=F.col("later"))).alias("measure_window_end"))
               .agg(F.sum("n").alias("supporting_readings")))
    return (report_backfill(readings, scales=CORRECTED_SCALES).filter(F.col("general_aqi") > UNHEALTHY_ABOVE)
            .select("sensor_id", "measure_window_end", "general_aqi")
            .join(support, ["sensor_id", "measure_window_end"], "left")
            .withColumn("supporting_readings", F.coalesce("supporting_readings", F.lit(0))))


def compass_point(direction: Column) -> Column:
    """Index from 0 (N, then clockwise) of a compass name or of whole degrees; null for anything else."""
    text = F.upper(F.trim(direction))
    degrees = F.when(text.rlike(r"^[0-9]{1,3}$"), text.try_cast("int"))
    named = F.nullif(F.array_position(F.array(*map(F.lit, COMPASS)), text), F.lit(0)) - 1
    return F.coalesce(named, F.when(degrees <= 360, F.floor((degrees + 11.25) / 22.5) % 16)).cast("int")


def _hour_of(messages: DataFrame, schema, clock: str) -> DataFrame:
    """Decoded payloads of distinct messages with the ``hour`` of their own clock."""
    return (messages.select(*POSITION_COLUMNS, "device_id", decode_body(F.col("body"), schema).alias("payload"))
            .dropDuplicates(POSITION_COLUMNS)
            .withColumn("hour", hour_bucket(parse_device_time(F.col("payload")[clock]))).filter("hour is not null"))


def pollution_by_wind(stations: DataFrame, turbines: DataFrame) -> DataFrame:
    """Per station device and wind direction: hours with messages, and mean CO, O3, NO2 and SO2 over them.

    An hour's wind is what most turbine messages of that hour say; of equally
    frequent directions, the first clockwise from north.  Messages are summed
    per device and hour before they meet the wind, one row an hour.
    """
    point = compass_point(F.col("payload.winddirection"))
    wind = (_hour_of(turbines, TURBINE_PAYLOAD_SCHEMA, "timestamp").groupBy("hour", point.alias("point")).count()
            .filter("point is not null").groupBy("hour")
            .agg(F.max_by("point", F.struct("count", -F.col("point"))).alias("point")))
    names = ["CO", "O3", "NO2", "SO2"]
    # Values as the readings table stores them.
    values = [json_number_or_null(F.col(f"payload.{n}")).cast("float").cast("double").alias(n) for n in names]
    hours = (_hour_of(stations, SENSOR_PAYLOAD_SCHEMA, "TIMESTAMP").select("device_id", "hour", *values)
             .groupBy("device_id", "hour")
             .agg(*reduce(list.__add__, [[F.sum(n).alias(f"sum_{n}"), F.count(n).alias(f"n_{n}")] for n in names])))
    direction = F.element_at(F.array(*map(F.lit, COMPASS)), F.col("point") + 1)
    return (hours.join(wind, "hour").groupBy("device_id", direction.alias("wind_direction"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 *[F.try_divide(F.sum(f"sum_{n}"), F.sum(f"n_{n}")).alias(f"mean_{n.lower()}") for n in names]))
