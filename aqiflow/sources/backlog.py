"""A backlog of landed messages, fed to a stream in order of time.

Landed files need not be in order, neither among each other nor inside.  Jobs
that go by the order of arrival can't take them as they come: a watermark
would drop rows, and alarms would open and close at the wrong messages.  So
everything that has landed is cut into slices of time by one range
partitioning, and the slices enter the stream one after another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aqiflow.sources.tables import hadoop_path, is_complete, names_in, path_exists

# Messages of one slice, which the stream takes in a single micro-batch, and of one task that sorts them.
MESSAGES_PER_SLICE = 50_000_000
MESSAGES_PER_TASK = 1_000_000


class TimeSlices:
    """Slices under ``root``: in ``waiting`` until :meth:`admit_next` moves one to ``admitted``, the stream's source.

    Rows of equal time share a slice, so a replayed message lies beside its
    original.  A slice is only admitted once the stream has worked off the
    one before, so the order doesn't hang on file times.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, *, time: str = "enqueued_time",
                 per_slice: int = MESSAGES_PER_SLICE):
        self.spark, self.schema, self.time, self.per_slice = spark, schema, time, per_slice
        self.waiting, self.admitted = f"{root}/waiting", f"{root}/admitted"

    def add(self, landed: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function: cut what has landed into slices; a retry replaces them."""
        n_rows = landed.count()
        n_slices = -(-n_rows // self.per_slice)
        if n_slices > 1:
            tasks = max(1, min(self.per_slice, n_rows) // MESSAGES_PER_TASK)
            landed = landed.repartitionByRange(n_slices * tasks, self.time)
            number = F.floor(F.spark_partition_id() / tasks)
        else:
            number = F.lit(0)
        (landed.withColumn("slice", F.format_string("%08d", number.cast("int")))
         .write.mode("overwrite").partitionBy("slice").parquet(f"{self.waiting}/{batch_id:012d}"))

    def admit_next(self) -> bool:
        """Let the earliest waiting slice into the stream; false if there is none."""
        for batch in names_in(self.spark, self.waiting):
            if not is_complete(self.spark, f"{self.waiting}/{batch}"):
                continue
            for name in names_in(self.spark, f"{self.waiting}/{batch}"):
                if name.startswith("slice="):
                    fs, source = hadoop_path(self.spark, f"{self.waiting}/{batch}/{name}")
                    _, folder = hadoop_path(self.spark, self.admitted)
                    fs.mkdirs(folder)
                    _, target = hadoop_path(self.spark, f"{self.admitted}/{batch}-{name.removeprefix('slice=')}")
                    if not fs.rename(source, target):
                        raise OSError(f"could not move {source} to {target}")
                    return True
        return False

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(f"{self.admitted}/*")


def run_in_order(slices: TimeSlices, landed: DataFrame, checkpoint: str,
                 start: Callable[[DataFrame], StreamingQuery], finish: Callable[[StreamingQuery], None]) -> None:
    """Work off everything that ``landed`` has: ``start`` runs on the stream once for each slice, in order.

    After a stop, a slice that was admitted but not worked off comes first.
    """
    resumed = path_exists(slices.spark, slices.admitted)
    finish(landed.writeStream.foreachBatch(slices.add).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())
    while resumed or slices.admit_next():
        resumed = False
        finish(start(slices.stream()))
