"""Writers: catalog tables, delimited files, JDBC export and keyed tables
with upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType


def ensure_table(spark: SparkSession, name: str, schema: StructType, fmt: str = "parquet",
                 comment: str | None = None) -> None:
    """Create the database of ``name`` (``db.table``) and the managed table
    if they are absent; an existing table is left as it is."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    note = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{note}")


def overwrite_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace the contents of table ``name`` with ``df``.

    The table is created from ``df`` if absent. Otherwise columns are matched
    by position and cast to the table's types, as an ``INSERT OVERWRITE``.
    """
    if not spark.catalog.tableExists(name):
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        df.write.format("parquet").saveAsTable(name)
        return
    target = spark.table(name).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{name} has {len(target.fields)} columns, the result {len(df.columns)}")
    aligned = df.select(*[F.col(f"`{c}`").cast(t.dataType).alias(t.name)
                          for c, t in zip(df.columns, target.fields)])
    aligned.write.insertInto(name, overwrite=True)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text (TSV with ``sep='\\t'``); nulls as empty fields."""
    (df.write.mode(mode).option("sep", sep).option("header", str(header).lower())
     .option("quote", "\u0000").option("emptyValue", "").csv(path))


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_partitions: int | None = None) -> None:
    """Append ``df`` to a relational table, every column as text except dates
    and timestamps, over a JDBC connection (UTF-8 text survives as is).

    ``num_partitions`` bounds the number of concurrent connections.
    """
    cols = [F.col(f"`{f.name}`") if isinstance(f.dataType, (DateType, TimestampType))
            else F.col(f"`{f.name}`").cast("string").alias(f.name) for f in df.schema.fields]
    out = df.select(*cols)
    if num_partitions:
        out = out.coalesce(num_partitions)
    out.write.jdbc(url, table, mode="append", properties=properties or {})


# --- Keyed tables -----------------------------------------------------------
#
# A keyed table is a Parquet folder partitioned by a hash bucket of its key
# columns. An upsert rewrites only the buckets its updates touch, through
# dynamic partition overwrite, so a small update to a large table writes a
# small amount of data and never truncates the table.

BUCKET = "_key_bucket"


def key_bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))


def _file_slot(keys: Sequence[str], files_per_bucket: int):
    """A second, independent hash of the key that spreads one bucket over
    ``files_per_bucket`` write tasks and files."""
    return F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(files_per_bucket))


def _bucketed_write(df: DataFrame, path: str, keys: Sequence[str], buckets: int,
                    files_per_bucket: int, dynamic: bool) -> None:
    slots = buckets * files_per_bucket
    spread = df.repartition(slots, BUCKET, _file_slot(keys, files_per_bucket))
    writer = spread.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BUCKET).parquet(path)


def write_keyed(df: DataFrame, path: str, keys: Sequence[str], buckets: int = 64,
                files_per_bucket: int = 1, bucket_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as a keyed table at ``path``, replacing what was there;
    one row per key. Choose ``buckets`` so a bucket is a comfortable unit to
    rewrite, and ``files_per_bucket`` so a bucket's file stays small enough
    for one task. ``bucket_by`` names the key columns that decide the bucket
    (default: all), so that updates of one customer, say, touch one bucket."""
    deduped = df.dropDuplicates(list(keys)).withColumn(BUCKET, key_bucket(bucket_by or keys, buckets))
    _bucketed_write(deduped, path, keys, buckets, files_per_bucket, dynamic=False)


def read_keyed(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan a keyed table, whole or by a column list. With another ``fmt``
    (a key-value store connector, say) ``path`` is passed as the load path
    and ``options`` name the keyspace and table; the column list and any
    filter on the key reach the source."""
    if fmt == "parquet":
        df = spark.read.options(**(options or {})).parquet(path).drop(BUCKET)
    else:
        reader = spark.read.format(fmt).options(**(options or {}))
        df = reader.load(path) if path else reader.load()
    return df.select(*columns) if columns else df


def append_to_store(df: DataFrame, fmt: str, options: dict) -> None:
    """Append to a keyed store whose writes replace rows with the same
    primary key (such as a wide-column store), which makes the append an
    upsert. Requires that store's connector."""
    df.write.format(fmt).options(**options).mode("append").save()


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``keys``.

    New keys are inserted. For an existing key every column present in
    ``updates`` is overwritten, nulls included; other columns keep their
    value. Each key must occur at most once in ``updates``.
    """
    keys = list(keys)
    supplied = [c for c in updates.columns if c not in keys]
    t = target.alias("t")
    u = updates.withColumn("_matched", F.lit(True)).alias("u")
    joined = t.join(u, keys, "full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in supplied:
            cols.append(F.when(F.col("u._matched"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)


def upsert_keyed(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 buckets: int = 64, files_per_bucket: int = 1, bucket_by: Sequence[str] | None = None) -> None:
    """Upsert ``updates`` into the keyed table at ``path`` (see :func:`upsert`).
    The last three arguments must be those the table was written with.

    Only the buckets holding an updated key are read, merged and rewritten;
    the driver receives their numbers, at most ``buckets`` of them. The merged
    rows are checkpointed to the shared checkpoint folder before the write,
    because a job may not overwrite files it is still reading.
    """
    from kestrel.session import checkpoint_root

    checkpoint_root(spark)
    tagged = updates.withColumn(BUCKET, key_bucket(bucket_by or keys, buckets))
    touched = [row[0] for row in tagged.select(BUCKET).distinct().collect()]
    if not touched:
        return
    current = spark.read.parquet(path).filter(F.col(BUCKET).isin(touched))
    merged = upsert(current, tagged, keys).checkpoint()
    _bucketed_write(merged, path, keys, buckets, files_per_bucket, dynamic=True)


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and
    run ``sql`` over them; a view may be defined over another view."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def to_console(stream: DataFrame, n: int = 10, checkpoint: str | None = None, output_mode: str = "append",
               every: str | None = None):
    """Print the first ``n`` rows of every micro-batch (for inspection)."""
    writer = (stream.writeStream.format("console").outputMode(output_mode)
              .option("numRows", n).option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start()
