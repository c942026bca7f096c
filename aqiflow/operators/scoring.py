"""Scoring tables of measurements against AQI scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.functions.scales import DEFAULT_SCALES, category, subindex, subindex_by_name
from aqiflow.operators.hourly import hourly_rollup
from aqiflow.functions.timecols import hour_index
from aqiflow.operators.joins import salted_join

# Stored measure column of each pollutant.
POLLUTANT_COLUMNS = {"NO2": "data_no2", "SO2": "data_so2", "CO": "data_co", "O3": "data_o3"}


def score_long_measures(readings: DataFrame, scales=None) -> DataFrame:
    """One row per reading and pollutant, scored by pollutant name."""
    long = (readings
            .select("sensor_id", "date_time", "entry_uid",
                    *[F.col(c).alias(name) for name, c in POLLUTANT_COLUMNS.items()])
            .unpivot(["sensor_id", "date_time", "entry_uid"], list(POLLUTANT_COLUMNS),
                     "pollutant", "value"))
    return long.select("sensor_id", "date_time", "entry_uid", "pollutant", "value",
                       subindex_by_name(F.col("value"), F.col("pollutant"), scales).alias("aqi"))


def score_station_hours(readings: DataFrame, scales=None) -> DataFrame:
    """Every station-hour scored on its own hourly maxima, with overall index and category."""
    s = DEFAULT_SCALES if scales is None else scales
    hourly = hourly_rollup(readings.filter(F.col("sensor_id").isNotNull()))
    scored = hourly.select(
        "sensor_id", "hour_start",
        subindex(F.col("max_no2"), s["NO2"]).alias("no2_aqi"),
        subindex(F.col("max_so2"), s["SO2"]).alias("so2_aqi"),
        subindex(F.col("max_co"), s["CO"]).alias("co_aqi"),
        subindex(F.col("max_o3"), s["O3"]).alias("o3_aqi"))
    general = F.greatest("no2_aqi", "so2_aqi", "co_aqi", "o3_aqi")
    return scored.select("*", general.alias("general_aqi"), category(general).alias("aqi_range"))


def compile_scale_table(scales: DataFrame) -> DataFrame:
    """Breakpoint rows to one row per scale and pollutant with bands ordered cleanest first."""
    band = F.struct("band", "c_lo", "c_hi", "i_lo", "i_hi")
    return (scales.groupBy("scale_id", "pollutant")
            .agg(F.sort_array(F.collect_list(band)).alias("bands"),
                 F.first("averaging").alias("averaging")))


def _band_index(x, bands):
    """Index of ``x`` on the first band with ``x <= c_hi``; above the top band, its ``i_hi``."""
    hit = F.filter(bands, lambda b: x <= b["c_hi"])
    first = F.get(hit, 0)
    top = F.get(bands, F.size(bands) - 1)
    line = (first["i_lo"].cast("double")
            + (first["i_hi"] - first["i_lo"]).cast("double") * (x - first["c_lo"])
            / (first["c_hi"] - first["c_lo"]))
    value = F.when(F.size(hit) > 0, line).otherwise(top["i_hi"].cast("double"))
    clamped = F.least(F.greatest(value, F.lit(-2147483648.0)), F.lit(2147483647.0))
    return F.when(x.isNotNull(), clamped.cast("int"))


def trailing_peaks(readings: DataFrame, span_hours: int = 8) -> DataFrame:
    """Station-hours (non-null stations) with each pollutant's hourly maximum and trailing peak."""
    hourly = hourly_rollup(readings.filter(F.col("sensor_id").isNotNull()))
    recent = (Window.partitionBy("sensor_id").orderBy("hour_idx")
              .rangeBetween(-(span_hours - 1), 0))
    return (hourly.withColumn("hour_idx", hour_index(F.col("hour_start")))
            .select("sensor_id", F.col("hour_start").alias("measure_window_end"),
                    *[F.col(f"max_{p}") for p in ("co", "o3", "no2", "so2")],
                    *[F.max(f"max_{p}").over(recent).alias(f"peak_{p}") for p in ("co", "o3", "no2", "so2")]))


def score_with_scales(readings: DataFrame, scales: DataFrame, span_hours: int = 8) -> DataFrame:
    """Score every station-hour against every scale of a breakpoint table.

    Per pollutant, a scale averaged over ``1h`` scores the hour's maximum and
    one averaged over ``8h`` the trailing peak.  Each station-hour becomes
    one row per pollutant, equi-joined on pollutant with the compiled scale
    table (one row per scale and pollutant), which is salted so that the four
    pollutant keys never funnel the data into four tasks.  The band is found with array
    functions and rows are regrouped per scale and station-hour.
    """
    compiled = compile_scale_table(scales)
    long = (trailing_peaks(readings, span_hours)
            .select("sensor_id", "measure_window_end",
                    F.explode(F.array(
                        *[F.struct(F.lit(p).alias("pollutant"),
                                   F.col(f"max_{p.lower()}").cast("double").alias("x_1h"),
                                   F.col(f"peak_{p.lower()}").cast("double").alias("x_8h"))
                          for p in ("CO", "O3", "NO2", "SO2")])).alias("m"))
            .select("sensor_id", "measure_window_end", "m.*"))
    joined = salted_join(long, compiled, "pollutant")
    x = F.when(F.col("averaging") == "8h", F.col("x_8h")).otherwise(F.col("x_1h"))
    indexed = joined.select("scale_id", "sensor_id", "measure_window_end", "pollutant",
                            _band_index(x, F.col("bands")).alias("idx"))

    def pick(p):
        return F.max(F.when(F.col("pollutant") == p, F.col("idx"))).alias(f"{p.lower()}_index")

    wide = (indexed.groupBy("scale_id", "sensor_id", "measure_window_end")
            .agg(pick("CO"), pick("O3"), pick("NO2"), pick("SO2")))
    return wide.select("*", F.greatest("co_index", "o3_index", "no2_index", "so2_index").alias("overall_index"))
