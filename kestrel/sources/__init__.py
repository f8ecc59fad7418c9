"""Readers and writers: Parquet tables, text lines, delimited files, JSON,
JDBC, keyed tables and streaming sources."""
