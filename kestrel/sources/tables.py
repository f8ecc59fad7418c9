"""Batch readers.

Every reader returns a lazy DataFrame; column lists are applied right at the
scan so Parquet reads only the needed columns and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table data."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally only some columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per text line over files or wildcard paths.

    Columns: ``source_file`` (the file path), ``value`` (the line, unchanged).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("source_file"), "value"))


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType,
             header: bool = True, sep: str = ",", null_value: str | None = None,
             quote: str | None = None) -> DataFrame:
    """Delimited-text scan with a declared schema.

    Malformed numbers become null (PERMISSIVE mode), the header line is
    skipped when ``header`` is true, and ``quote=''`` turns quoting off, as
    plain delimited tables expect.
    """
    reader = (spark.read.schema(schema).option("header", str(header).lower())
              .option("sep", sep).option("mode", "PERMISSIVE"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path)


def read_json(spark: SparkSession, paths: str | Sequence[str],
              schema: StructType | None = None) -> DataFrame:
    """JSON-lines scan across folders; declare ``schema`` to skip inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def external_table(spark: SparkSession, name: str, path: str, schema: StructType,
                   sep: str = "\t", header: bool = False,
                   null_value: str | None = None) -> DataFrame:
    """Register a catalog table over delimited files at ``path`` and return it.

    Quoting is off, so a field is exactly the text between separators.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opts = {"sep": sep, "header": str(header).lower(), "quote": ""}
    if null_value is not None:
        opts["nullValue"] = null_value
    opt_sql = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING csv OPTIONS ({opt_sql}) "
              f"LOCATION '{path}'")
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Load a relational table or ``(query) alias``; split the read on a
    numeric column when bounds are given so many tasks read in parallel."""
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
