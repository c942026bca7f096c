"""Readers and writers: Parquet tables and files, JDBC, broker streams."""
