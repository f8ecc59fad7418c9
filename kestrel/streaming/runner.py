"""Running streams and reading back what they wrote.

:class:`ChangeLog` is a ``foreachBatch`` sink that writes each micro-batch to
``<root>/batch_id=<n>`` with overwrite, so a replayed batch replaces its own
files. :class:`PartialAggregates` writes several partial aggregates of each
micro-batch the same way; readers merge them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.session import setting

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ChangeLog:
    """Idempotent per-batch Parquet sink and its reader."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Every row written so far, with its ``batch_id``."""
        full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
        if not _exists(spark, self.root):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.root)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    return _exists(spark, path)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote earlier in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def start(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", trigger: dict | None = None, name: str | None = None,
          fmt: str | None = None, path: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a checkpoint, into a ``foreachBatch`` sink or a
    file format. ``trigger`` defaults to processing everything available
    and stopping (``availableNow``); pass ``{"processingTime": "10 seconds"}``
    for a long-lived job. Restarting with the same checkpoint resumes from
    the stored positions and state.

    State lives in RocksDB, on the executors' disks rather than in their
    memory, with its changes in the checkpoint. A session that names another
    state store keeps it, and so does a checkpoint that was begun with one."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt).option("path", path)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    spark = stream.sparkSession
    chosen = spark.conf.get(STATE_STORE)
    with setting(spark, STATE_STORE, ROCKSDB if chosen.endswith("HDFSBackedStateStoreProvider") else chosen):
        return writer.start()  # the stream keeps the settings of this moment


def run_to_end(stream: DataFrame, checkpoint: str, sink=None, output_mode: str = "append",
               fmt: str | None = None, path: str | None = None) -> None:
    """Process everything available now, then stop."""
    query = start(stream, checkpoint, sink, output_mode, fmt=fmt, path=path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def listing_tasks(spark: SparkSession, tasks: int = 64):
    """Within the block, list many folders with at most ``tasks`` listing
    tasks (each lists a share of the folders) instead of one task per folder.
    File listing happens when a reader resolves its paths, so wrap the read."""
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))


class PartialAggregates:
    """``foreachBatch`` sink computing several results from one micro-batch.

    The stream deduplicates its input upstream; each micro-batch is read
    once (persisted while in use) and every named function turns it into
    partial aggregates written to ``<root>/<name>/batch_id=<n>``. A replayed
    batch replaces its own folders, so nothing is counted twice. Readers
    merge the partials of all batches (sums add, minima and maxima combine),
    so no aggregation state is kept in the stream and one pass over the
    source serves every result.
    """

    def __init__(self, root: str, parts: dict[str, Callable[[DataFrame], DataFrame]]):
        self.root = root.rstrip("/")
        self.parts = parts
        self.schemas: dict[str, StructType] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # At most one file per core for each part of a batch.
        width = batch.sparkSession.sparkContext.defaultParallelism
        batch.persist()
        try:
            for name, fn in self.parts.items():
                (fn(batch).coalesce(width).write.mode("overwrite")
                 .parquet(f"{self.root}/{name}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession, name: str, example: DataFrame) -> DataFrame:
        """All partial rows of ``name``; ``example`` is any DataFrame with the
        schema the part produces (the part applied to the stream itself)."""
        return ChangeLog(f"{self.root}/{name}").read(spark, example.schema).drop("batch_id")


def run_partials(spark: SparkSession, stream: DataFrame, folder: str,
                 parts: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Run ``stream`` to the end into a :class:`PartialAggregates` sink under
    ``folder`` and return every part's partial rows by name."""
    sink = PartialAggregates(f"{folder}/parts", parts)
    run_to_end(stream, f"{folder}/checkpoint", sink, "append")
    return {name: sink.read(spark, name, fn(stream)) for name, fn in parts.items()}
