"""aqiflow: air-quality telemetry on Spark.

Turns broker messages from air-quality stations into typed, fingerprinted
readings, rolls them up per station and hour, scores NO2, SO2, CO and O3
against Air Quality Index breakpoint scales, and writes readings and hourly
reports to files or SQL tables.  Every transformation is a plain
``DataFrame -> DataFrame`` function built from native Spark expressions, so
the same code serves batch backfills and Structured Streaming.

Layout:

* ``aqiflow.functions``  column expressions (payload decoding, time, fingerprints, scales)
* ``aqiflow.operators``  DataFrame transformations (ingest, rollups, reports, scoring)
* ``aqiflow.sources``    table, file and JDBC readers and writers
* ``aqiflow.streaming``  Structured Streaming jobs
* ``aqiflow.plans``      end-to-end jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
