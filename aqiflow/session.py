"""Session settings and working locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Stored times are local wall times held in an instant type; every date
# function must see them as UTC fields, so jobs pin the session zone.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session settings that stored times and message bodies assume."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    # An object that repeats a key is still JSON; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and staging written by jobs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh private folder, set as the context's
    checkpoint folder so every later job of that session shares it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) that every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aqiflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/aqiflow/{name}-{uuid.uuid4().hex[:12]}"
