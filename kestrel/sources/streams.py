"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kestrel.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its Parquet files.

    The schema is taken from the table itself, so nothing is inferred per
    batch. A table may be a folder of part files or a single file; a stream
    needs a folder, so for a single file the folder around it is read and
    other names in it are left out.
    """
    table = spark.read.parquet(table_path(data_dir, name))
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return stream_parquet(spark, data_dir, table.schema, f"{name}.parquet", max_files_per_trigger)
    return stream_parquet(spark, table_path(data_dir, name), table.schema,
                          max_files_per_trigger=max_files_per_trigger)


def stream_parquet(spark: SparkSession, directory: str, schema: StructType,
                   file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``directory`` as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def stream_files(spark: SparkSession, directory: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``directory``.

    Files already present when the query first starts are read too; files
    must be complete and immutable once they appear.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(directory)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket. Not replayable: use only for demonstrations."""
    return (spark.readStream.format("socket")
            .option("host", host).option("port", port).load())


def stream_topics(spark: SparkSession, brokers: str, topics: str | list[str],
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of one or more Kafka topics as
    ``(key, value, topic, partition, offset, arrived)`` with text key and value.

    ``starting_offsets`` applies only when the query has no checkpoint yet;
    after that, positions come from the checkpoint's offset log. Needs the
    Kafka connector on the classpath.
    """
    topics = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().selectExpr(
        "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value",
        "topic", "partition", "offset", "timestamp AS arrived")
