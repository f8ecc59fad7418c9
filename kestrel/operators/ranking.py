"""Top-k, ranking and gap-free numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in ``rank_col``.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject (a per-partition
    heap, never a full sort); the numbering then runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    The rank filter lets Spark prune each group to k rows before the window
    shuffle completes (a WindowGroupLimit node).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def with_sequence(df: DataFrame, name: str = "seq") -> DataFrame:
    """Number rows 1..N without gaps or repeats, in input order, with no
    shuffle of the rows.

    Each row gets its input partition and its position inside it
    (``monotonically_increasing_id`` counts up within a partition). The rows
    per partition are counted (a tiny aggregate, one row per partition), the
    running offsets are computed on that small table and joined back by
    broadcast, whose size is bounded by the partition count.

    The input must be a repeatable plan (a scan with narrow transforms), as
    the counting and the numbering evaluate it separately and must see the
    same partitions.
    """
    tagged = df.select("*", F.spark_partition_id().alias("_seq_part"),
                       F.monotonically_increasing_id().alias("_seq_pos"))
    counts = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_rows"))
    offsets = counts.select(
        "_seq_part",
        F.coalesce(F.sum("_seq_rows").over(
            Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_seq_offset"))
    local = F.col("_seq_pos") - F.shiftleft(F.col("_seq_part").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_seq_part")
    return (numbered.withColumn(name, F.col("_seq_offset") + local + 1)
            .drop("_seq_part", "_seq_pos", "_seq_offset"))
