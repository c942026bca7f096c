"""End-to-end jobs.  Each takes ``(spark, data_dir)``: the folder holding the
input tables as ``<name>.parquet``.  Jobs that write tables put them in a
new run folder under the session's shared work root and return what they
wrote, read back."""
