"""Whole jobs. Each query function takes ``(spark, data_dir)``, reads the
tables it needs from ``data_dir`` (one Parquet file per table), runs the
operators and returns the result DataFrame. Jobs that also run as
applications have a ``main`` entry point taking paths on the command line.

Where a result can be stated in SQL, the module keeps that statement as a
constant beside the query (DuckDB dialect, tables as views by name); the test
suite compares the two.
"""
