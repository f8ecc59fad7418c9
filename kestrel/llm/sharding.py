"""Contiguous shards of near-equal size that never split equal texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.ordering import number_in_groups

# Bytes that a document takes beside its text.
ROW_BYTES = 16
# Texts are ordered by hash and grouped by its leading bits. At most 2**20
# group sizes reach the driver, whatever the number of documents.
GROUP_BITS = 20


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous runs hold all
    ``sizes``, found by bisection with a greedy check."""
    ends = np.concatenate(([0], np.cumsum(sizes)))

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
            if at == len(sizes):
                return True
        return False

    low = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards))
    high = int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """Index after the last group of each shard but the final one.

    No shard exceeds the smallest feasible capacity; within that, each cut
    lies as near as it can to an equal share of what is left.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    # Filling shards from the back gives the earliest place for each cut.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        share = ends[at] + (ends[-1] - ends[at]) / left
        near = int(np.searchsorted(ends, share))
        if near > at and (near == len(ends) or share - ends[near - 1] < ends[near] - share):
            near -= 1
        latest = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        at = min(max(near, earliest[left - 1], at), latest)
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    A document's size is its text's UTF-8 bytes plus ``ROW_BYTES``. Equal
    texts stay in one shard, so a shard is larger than an even share only if
    one text's copies are. Documents are ordered by text hash, which also
    mixes them.

    Returns doc_id, size, text_crc32, shard and slot (gap-free from 0 within
    a shard). A null text counts as an empty one; null and repeated doc_ids
    are kept as rows of their own; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_hash"))
    rows = rows.withColumn("_group", F.shiftrightunsigned("_hash", 64 - GROUP_BITS).cast("int"))
    sizes = rows.groupBy("_group").agg(F.sum("size").alias("size")).toArrow().sort_by("_group")
    groups = sizes["_group"].to_numpy()
    firsts = [int(groups[c]) if c < len(groups) else 2 ** GROUP_BITS
              for c in cut_points(sizes["size"].to_numpy(), shards)]
    shard = F.size(F.filter(F.lit(firsts), lambda first: first <= F.col("_group")))
    placed = number_in_groups(rows.withColumn("shard", shard), "shard", ["_group", "_hash", "doc_id"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
