"""Micro-batch sinks that stay exact across retries and restarts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch"


def batch_label(checkpoint: str, batch_id: int) -> str:
    """Label of one micro-batch: stable across restarts from the same checkpoint, unique across checkpoints."""
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:10]}-{batch_id:012d}"


def start_batches(df: DataFrame, write, checkpoint: str, *, mode: str = "append",
                  every: str | None = None) -> StreamingQuery:
    """Start ``write`` on micro-batches of what there is, or of what each interval ``every`` brings."""
    when = {"availableNow": True} if every is None else {"processingTime": every}
    return (df.writeStream.outputMode(mode).foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**when).start())


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow``; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
