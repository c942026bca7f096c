"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqiflow.llm.common import stored


def _replace(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """Put a node's ``parent``, if it has one, in its place."""
    return (df.join(hooks.select(F.col("node").alias(column), F.col("parent").alias("_parent")), column, "left")
            .withColumn(column, F.coalesce("_parent", column)).drop("_parent"))


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b).

    In each pass every node hooks onto its smallest lower neighbour, and the
    edges move to the hooks' targets, until none is left between two nodes.
    """
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("component", F.col("node")), "labels")

    def ordered(df: DataFrame) -> DataFrame:
        return (df.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .distinct())

    edges = stored(ordered(edges), "edges")
    while not edges.isEmpty():
        hooks = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        hooks = stored(_replace(hooks, "parent", hooks), "hooks")
        labels = stored(_replace(labels, "component", hooks), "labels")
        edges = stored(ordered(_replace(_replace(edges, "a", hooks), "b", hooks)), "edges")
    return labels
