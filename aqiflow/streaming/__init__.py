"""Structured Streaming jobs: ingest, replay removal, activity and live reports.

Each builder takes a streaming DataFrame and returns either a streaming
DataFrame or a started ``StreamingQuery``.  Every query has a checkpoint
folder; sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that keys each micro-batch's output by its batch id,
so a replayed batch overwrites instead of repeating rows.
"""
