"""kestrel: batch and streaming analytics jobs for web logs, shopping logs,
keyed tables, stock-order feeds, word feeds and short posts, written as
plain Spark DataFrame transformations.

Layout:

* ``kestrel.sources``   readers and writers (Parquet, text, CSV, JSON, JDBC,
  keyed tables, streams).
* ``kestrel.functions`` column expressions shared by several operators
  (parsers, tokenizers, seeded buckets).
* ``kestrel.operators`` DataFrame -> DataFrame transforms, free of I/O, so the
  same function serves a table and a micro-batch.
* ``kestrel.streaming`` Structured Streaming runners and stream jobs.
* ``kestrel.plans``     whole jobs: read the tables of a data folder, run the
  operators and return the result; some also run as applications.
"""

__version__ = "0.1.0"
