"""Tables that a stream keeps up to date by key, cheap to read however long the stream has run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aqiflow.sources.tables import is_complete, names_in

# Micro-batches after which the change log is folded into a new snapshot.
FOLD_EVERY = 20

_BATCH = "_batch"


class KeyedTable:
    """Rows per key under ``path``, changed by the micro-batches of one stream.

    Each micro-batch is a folder of ``changes``.  After every ``fold_every``
    batches, the table's state is written to ``snapshots``; a reader takes the
    newest complete snapshot and the few batches after it.  Nothing is changed
    in place: a retried batch replaces its own folder, and a snapshot that was
    cut short lacks its end marker and is passed over.  Folders that newer
    snapshots cover can be expired by a retention rule.

    By default the last row written for a key counts.  With ``merge``, a
    function from all rows to one row per key, batches hold increments, as in
    partial aggregates.  ``cluster_by`` orders snapshots by a column, so that
    readers of a range skip most files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: list[str], *,
                 merge=None, cluster_by: str | None = None, fold_every: int = FOLD_EVERY):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self.path, self.keys = spark, path, keys
        self.merge, self.cluster_by, self.fold_every = merge, cluster_by, fold_every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function: store a micro-batch; storing it again replaces it."""
        rows = rows.select(*self.schema.names, F.lit(batch_id).cast("long").alias(_BATCH))
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/{batch_id:012d}")
        if (batch_id + 1) % self.fold_every == 0:
            state = self._state(batch_id, below=batch_id)
            if self.cluster_by is not None:
                state = state.repartitionByRange(self.cluster_by)
            state.write.mode("overwrite").parquet(f"{self.path}/snapshots/{batch_id:012d}")

    def changes(self, batch_id: int) -> DataFrame:
        """What one micro-batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/changes/{batch_id:012d}")

    def folders(self, upto: int | None = None, below: int | None = None) -> list[str]:
        """What a reader opens: the newest complete snapshot, and the changes after it up to batch ``upto``."""
        def taken(kind: str, limit: int | None) -> list[str]:
            return [n for n in names_in(self.spark, f"{self.path}/{kind}") if limit is None or int(n) <= limit]

        limit = upto if below is None else below - 1
        snapshot = next((n for n in reversed(taken("snapshots", limit))
                         if is_complete(self.spark, f"{self.path}/snapshots/{n}")), None)
        return ([f"{self.path}/snapshots/{snapshot}"] if snapshot else []) + [
            f"{self.path}/changes/{n}" for n in taken("changes", upto) if snapshot is None or n > snapshot]

    def _state(self, upto: int | None, below: int | None = None) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(_BATCH, LongType())])
        folders = self.folders(upto, below)
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*folders)
        if self.merge is not None:
            return self.merge(rows).select(*self.schema.names, F.lit(upto or 0).cast("long").alias(_BATCH))
        values = [c for c in self.schema.names if c not in self.keys]
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values, _BATCH), _BATCH).alias("last"))
        return last.select(*self.keys, "last.*").select(*self.schema.names, _BATCH)

    def read(self, upto: int | None = None) -> DataFrame:
        """The current rows, or those after batch ``upto``."""
        return self._state(upto).select(*self.schema.names)
