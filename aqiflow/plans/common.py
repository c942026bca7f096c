"""Shared steps of the jobs: inputs, the default report time, and report and readings tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, StructField, StructType

from aqiflow.functions.timecols import parse_ts_text, ts_text
from aqiflow.operators.report import REPORT_SCHEMA
from aqiflow.session import run_dir, use_utc
from aqiflow.sources.published import PublishedTable
from aqiflow.sources.tables import read_table, write_partitioned

SENSOR_MESSAGES = "sensor_messages"
READINGS_HISTORY = "readings_history"
TURBINE_MESSAGES = "turbine_messages"
AQI_SCALES = "aqi_scales"


def start(spark: SparkSession) -> None:
    use_utc(spark)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return read_table(spark, data_dir, READINGS_HISTORY)


def messages(spark: SparkSession, data_dir: str, name: str = SENSOR_MESSAGES) -> DataFrame:
    start(spark)
    return read_table(spark, data_dir, name)


def latest_time(df: DataFrame, column: str = "date_time") -> dt.datetime:
    """Latest value of a timestamp column (one aggregate row to the driver)."""
    text = df.agg(ts_text(F.max(column)).alias("t")).first()["t"]
    if text is None:
        raise ValueError("no readings to take a report time from")
    return parse_ts_text(text)


def with_field(schema: StructType, name: str, data_type=DateType()) -> StructType:
    """A copy of ``schema`` with one more field."""
    return StructType([*schema.fields, StructField(name, data_type)])


def report_table(spark: SparkSession, path: str) -> PublishedTable:
    """The report table at ``path``: one row per station and hour, whoever reported it."""
    return PublishedTable(spark, path, REPORT_SCHEMA, ["sensor_id", "measure_window_end"], "measure_window_end")


def write_report_table(spark: SparkSession, report: DataFrame, name: str, table: str | None = None) -> DataFrame:
    """Merge report rows into the report table at ``table`` (default: a new one); return the whole table."""
    target = report_table(spark, table or run_dir(spark, name) + "/report")
    target.merge(report)
    return target.read()


def write_readings_table(spark: SparkSession, readings_df: DataFrame, name: str) -> DataFrame:
    """Write readings partitioned by the date of their wall time; return them read back."""
    path = run_dir(spark, name) + "/readings"
    write_partitioned(readings_df.withColumn("date", F.to_date("date_time")), path, ["date"])
    return spark.read.schema(with_field(readings_df.schema, "date")).parquet(path).drop("date")
