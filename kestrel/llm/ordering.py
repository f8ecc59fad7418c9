"""Tables written once and gap-free numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import run_folder, setting

# Python gets rows in batches of about this size, however long their texts are.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, so
    later steps neither repeat its work nor depend on any executor's disk."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    with setting(spark, *BATCH_BYTES):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a written table of a few numbers a row for broadcast, if it has at
    most ``most_rows`` rows; a larger one is joined by exchanging both sides."""
    return F.broadcast(df) if df.count() <= most_rows else df


def number_in_groups(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, by ``order``.

    A group may hold any share of the rows: rows are dealt out by ranges of
    (group, order), so a large group spans many tasks. Only one row per task
    and group (its first position and row count) is gathered to turn places
    within a task into places within a group.
    """
    keys = [group, *order]
    dealt = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
             .select("*", F.spark_partition_id().alias("_task"),
                     F.monotonically_increasing_id().alias("_place")))
    dealt = written(dealt, "numbering")
    spans = dealt.groupBy(group, "_task").agg(F.min("_place").alias("_first"),
                                              F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(F.col(group).alias("_span_group"), F.col("_task").alias("_span_task"), "_first",
                         F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    same = F.col(group).eqNullSafe(F.col("_span_group")) & (F.col("_task") == F.col("_span_task"))
    return (dealt.join(F.broadcast(spans), same)
            .withColumn(name, F.col("_place") - F.col("_first") + F.col("_before"))
            .drop("_task", "_place", "_span_group", "_span_task", "_first", "_before"))
