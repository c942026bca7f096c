"""Published tables: readers see a change of many partitions whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aqiflow.sources.tables import is_complete, names_in


class PublishedTable:
    """A keyed table under ``path``, partitioned by the date of the timestamp column ``dated_by``.

    A change writes the partitions it touches to a new folder of ``data`` and
    then a new entry of ``versions``, which says where each date's rows are.
    Readers go by the newest complete version.  A change that fails before
    that leaves the table as it was, and can simply be run again.  Two changes
    at once can't both become the next version; the later one fails.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: list[str], dated_by: str):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self.path, self.keys, self.dated_by = spark, path.rstrip("/"), keys, dated_by

    def _version(self) -> int:
        """Number of the newest complete version; 0 before the first."""
        return next((int(n) for n in reversed(names_in(self.spark, f"{self.path}/versions"))
                     if is_complete(self.spark, f"{self.path}/versions/{n}")), 0)

    def _folders(self, version: int) -> dict[str, str]:
        """The folder of each date in a version."""
        if not version:
            return {}
        rows = self.spark.read.schema("date string, folder string").parquet(f"{self.path}/versions/{version:012d}")
        return {r["date"]: r["folder"] for r in rows.collect()}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{f}" for f in folders])

    def exists(self) -> bool:
        return self._version() > 0

    def read(self) -> DataFrame:
        return self._rows(sorted(self._folders(self._version()).values()))

    def merge(self, updates: DataFrame) -> None:
        """Replace rows whose keys ``updates`` has, and add the others; only the dates it touches are rewritten.

        ``updates`` may read this very table, as its files are never changed.
        It must not hold a key twice, nor a row without a date.
        """
        folders = self._folders(self._version())
        # Also past a version that a failed change left unfinished.
        version = int(([f"{0:012d}"] + names_in(self.spark, f"{self.path}/versions"))[-1]) + 1
        change = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        date = F.date_format(self.dated_by, "yyyy-MM-dd")
        updates = updates.select(*self.schema.names)
        if not folders:
            self._write(updates, date, change)
            self._publish(version, {name.removeprefix("date="): f"{change}/{name}" for name in
                                    names_in(self.spark, f"{self.path}/data/{change}") if name.startswith("date=")})
            return
        updates.write.parquet(f"{self.path}/data/{change}-updates")
        updates = self._rows([f"{change}-updates"])
        touched = [r[0] for r in updates.select(date).distinct().collect()]
        kept = self._rows([folders[d] for d in touched if d in folders]).join(
            updates.select(*self.keys), self.keys, "left_anti")
        self._write(kept.select(*self.schema.names).unionByName(updates), date, change)
        self._publish(version, folders | {d: f"{change}/date={d}" for d in touched})

    def _write(self, rows: DataFrame, date: Column, change: str) -> None:
        (rows.withColumn("date", date).hint("rebalance", "date")
         .write.partitionBy("date").parquet(f"{self.path}/data/{change}"))

    def _publish(self, version: int, folders: dict[str, str]) -> None:
        rows = self.spark.createDataFrame(sorted(folders.items()), "date string, folder string")
        rows.coalesce(1).write.mode("error").parquet(f"{self.path}/versions/{version:012d}")
