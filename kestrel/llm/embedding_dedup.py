"""Near-duplicate vectors found by counting collisions of projections.

Two close vectors fall close together on most random lines, distant ones on
few. Within a cell of vectors, every vector is the centre of a window on each
sorted line; pairs that share enough windows are confirmed by their cosine.
Cells come from coarse hashes of the vectors, several tables of them, so that
the work follows the number of vectors instead of its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.ordering import written

LINES = 32
# Vectors compared at once; a larger cell is split into blocks, compared two by two.
BLOCK = 1024
# Chance that a link goes unseen, for each of the two filters.
MISSED = 1e-4


def _chance_of_window(distance: float, half_width: float) -> float:
    return math.erf(half_width / distance / math.sqrt(2))


def least_collisions(chance: float) -> int:
    """The most collisions to ask for while missing a link at most ``MISSED`` of the time."""
    below, count = 0.0, 0
    while True:
        below += math.comb(LINES, count) * chance ** count * (1 - chance) ** (LINES - count)
        if below > MISSED:
            return count
        count += 1


def _unit(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_in_block(x: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of rows of ``x`` (unit vectors) with at least this cosine."""
    n, distance = len(x), math.sqrt(2 - 2 * least_cosine)
    half_width = 0.6745 * distance  # a link this far apart shares half of the windows
    lines = x @ np.random.default_rng(7).standard_normal((x.shape[1], LINES))
    shared = []
    for line in lines.T:
        order = np.argsort(line, kind="stable")
        ahead = np.searchsorted(line[order], line[order] + half_width, side="right") - np.arange(n) - 1
        a = np.repeat(np.arange(n), ahead)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(ahead) - ahead, ahead)
        a, b = order[a], order[b]
        shared.append(np.minimum(a, b) * n + np.maximum(a, b))
    counts = np.bincount(np.concatenate(shared), minlength=1)
    pairs = np.flatnonzero(counts >= max(1, least_collisions(_chance_of_window(distance, half_width))))
    a, b = pairs // n, pairs % n
    alike = np.concatenate([np.einsum("ij,ij->i", x[a[k:k + 50_000]], x[b[k:k + 50_000]]) >= least_cosine
                            for k in range(0, len(a), 50_000)] or [np.empty(0, bool)])
    return a[alike], b[alike]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows by links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    ``vectors`` has vec_id, embedding (array of floats) and label. Returns per
    row: vec_id, n_links (other rows linked with it), component_id (smallest
    vec_id reachable by links) and kept (vec_id is that one). A vector that is
    null, empty, zero or holds a null or non-finite number, or whose label is
    null, links with nothing; so do vectors of different lengths.

    Equal vectors are compared once and counted as often as they occur. Every
    confirmed link is exact; a link right at the threshold is missed about
    once in 5,000, a closer one less often. A large cell, such as one that
    holds a group of near-copies, is compared in blocks by many tasks, which
    return counts and one link per vector, not pairs.
    """
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("same", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    classes = written(rows.filter("usable").groupBy("same").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "vector-classes")

    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes = max(0, math.ceil(math.log2(max(largest, 1) / (BLOCK / 2))))
    together = (1 - math.acos(least_cosine) / math.pi) ** planes
    tables = 1 if planes == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                sides = _unit(part["embedding"], size) @ np.random.default_rng(11).standard_normal((size, tables * planes))
                codes = ((sides > 0).reshape(len(part), tables, planes) @ (1 << np.arange(planes))).astype(np.int64)
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), table, np.int32)), pa.array(codes[:, table]),
                         pa.array(np.full(len(part), size, np.int32)), part["label"],
                         pa.array([c.tobytes() for c in codes[:, :table]], pa.binary()),
                         part["same"], part["copies"], part["embedding"]],
                        names=["table", "code", "size", "label", "earlier", "same", "copies", "embedding"])

    cell = ["table", "code", "size", "label"]
    kind = {f.name: f.dataType.simpleString() for f in classes.schema}
    dealt = classes.mapInArrow(deal, f"table int, code long, size int, label {kind['label']}, earlier binary, "
                                     f"same long, copies long, embedding {kind['embedding']}")
    blocks = dealt.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int")
    placed = dealt.join(blocks, cell).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))

    def compare(group: pa.Table) -> pa.Table:
        x = _unit(group["embedding"], group["size"][0].as_py())
        a, b = linked_in_block(x, least_cosine)
        block, across = group["own"].to_numpy(), group["i"][0].as_py() != group["j"][0].as_py()
        table = group["table"][0].as_py()
        earlier = np.frombuffer(b"".join(group["earlier"].to_pylist()), np.int64).reshape(len(x), table)
        # Each pair counts once: in the first table that brings it together.
        new = ~(earlier[a] == earlier[b]).any(axis=1) & (block[a] != block[b] if across else True)
        a, b = a[new], b[new]
        copies, same = group["copies"].to_numpy(), group["same"].to_numpy()
        links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
        linked = np.flatnonzero(links)
        return pa.table({"same": same[linked], "root": same[_roots(len(x), a, b)[linked]],
                         "links": links[linked].astype(np.int64)})

    found = written(placed.groupBy(*cell, "i", "j").applyInArrow(compare, "same long, root long, links long"), "vector-links")
    counts = found.groupBy("same").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("same").alias("a"), F.col("root").alias("b")))
    known = (classes.select("same", "vec_id", "copies").join(counts, "same", "left")
             .join(groups.withColumnRenamed("id", "same"), "same", "left")
             .withColumn("component", F.coalesce("component", "same")))
    smallest = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = known.join(smallest, "component").select(
        "same", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("vec_id", "same").join(known, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
