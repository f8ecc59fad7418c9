"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree sorts all documents by their signature, read from another place in
it. Documents that are alike share a prefix in some tree, so they stand close
together there. Pairs found that way are confirmed on their full shingle sets. Where
many documents stand close together, because they share a template or a long
passage, their rarest shingles tell which of them can be alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.ordering import broadcast_if_small, written
from kestrel.llm.words import Words, mixed, release_memory, squeezed, unsqueezed

SHINGLE = 5
# Documents that share LEVELS signature values at the head of a tree form a
# region. At similarity 0.75, a pair shares none of the regions of TREES trees
# once in 6,000 times.
TREES, LEVELS = 16, 3
SIGNATURE = TREES * LEVELS
# Up to this size, a region compares all its documents with each other.
SMALL_REGION = 12
# Rows of a larger region taken together.
REGION_PART = 4096
# Marks the documents of regions that weren't compared whole.
CROWDED = b""
# Shingles are counted by this many leading bits of their hash, in slices.
COUNT_BITS, SLICE_BITS = 22, 16
# Signatures that agree less aren't worth confirming: at similarity 0.75 it
# happens about once in 20,000 pairs.
LEAST_AGREEMENT = 0.5


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their hashes, text by text, and the
    bounds between texts. A text of fewer words has all of them as one shingle."""
    words = Words(texts, lower=True)
    counts = words.counts()
    doc = np.repeat(np.arange(len(counts)), np.where(counts < SHINGLE, counts > 0, counts - SHINGLE + 1))
    starts = np.arange(len(doc)) - np.searchsorted(doc, doc) + words.first[doc]
    hashes = np.empty(len(doc), dtype=np.uint64)
    for size in range(1, SHINGLE + 1):
        mine = np.flatnonzero(np.minimum(counts, SHINGLE)[doc] == size)
        if len(mine):
            hashes[mine] = words.windows(size)[starts[mine]] + np.uint64(size)
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    hashes, doc = hashes[new], doc[new]
    return hashes, np.searchsorted(doc, np.arange(len(counts) + 1))


def _parts(batches: Iterator[pa.RecordBatch], most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size."""
    for batch in batches:
        rows = max(1, int(len(batch) * most_bytes / max(batch.nbytes, 1)))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
    release_memory()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in _parts(batches):
        hashes, bounds = shingle_sets(batch["text"])
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        signature = np.zeros((len(batch), SIGNATURE), dtype=">u2")
        digest = np.zeros(len(batch), dtype=np.uint64)
        if len(full):
            for k, factor in enumerate(factors):
                # The high bits of a product with an odd number order the shingles anew.
                signature[full, k] = mixed(np.minimum.reduceat(hashes * factor, bounds[:-1][full])) >> np.uint64(48)
            digest[full] = np.add.reduceat(mixed(hashes), bounds[:-1][full])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(sizes.astype(np.int64)), pa.array(digest.view(np.int64)),
             pa.array([row.tobytes() for row in signature], pa.binary())],
            names=["doc_id", "text_hash", "n_shingles", "digest", "signature"])


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature once per tree, turned so that the tree's values lead.
    They are whole; of all values, the lower byte follows."""
    for batch in batches:
        signatures = batch["signature"].to_pylist()
        low = [s[1::2] for s in signatures]
        for tree in range(TREES):
            cut = tree * LEVELS
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), tree, np.int32)),
                 pa.array([s[2 * cut:2 * (cut + LEVELS)] + b[cut:] + b[:cut] for s, b in zip(signatures, low)], pa.binary()),
                 batch["doc_id"]], names=["tree", "turned", "doc_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among rows sorted by tree and signature.

    In a small region, all pairs. In a larger one the prefix grows deeper: each
    document is paired with the next ones in order, which share the longest
    prefix with it, and with the region's central document, the one most like
    the typical signature. A pair (x, x) names the central document of a
    region that other tasks may hold a part of, or, with the region
    ``CROWDED``, a document whose region wasn't compared whole.
    """
    def pairs(ids: np.ndarray, values: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        agreement = np.concatenate([(values[a[k:k + 50_000]] == values[b[k:k + 50_000]]).mean(axis=1)
                                    for k in range(0, len(a), 50_000)] or [np.empty(0)])
        good = agreement >= LEAST_AGREEMENT
        a, b, agreement = ids[a[good]], ids[b[good]], agreement[good]
        return batch_of(np.minimum(a, b), np.maximum(a, b), agreement, None)

    def batch_of(a, b, agreement, region) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b), pa.array(agreement, pa.float64()),
             pa.array([region] * len(a), pa.binary())], names=["a", "b", "agreement", "region"])

    def centre(values: np.ndarray) -> int:
        typical = np.partition(values, len(values) // 2, axis=0)[len(values) // 2]
        return int((values == typical).sum(axis=1).argmax())

    def work(rows: pa.Table, edge: bool) -> Iterator[pa.RecordBatch]:
        ids = rows["doc_id"].to_numpy()
        raw = np.frombuffer(b"".join(rows["turned"].to_pylist()), np.uint8).reshape(len(rows), -1)
        lead, values = raw[:, :2 * LEVELS], raw[:, 2 * LEVELS:]
        head = np.column_stack([rows["tree"].to_numpy(), lead])
        new = np.concatenate(([True], (head[1:] != head[:-1]).any(axis=1)))
        region = np.cumsum(new) - 1
        sizes = np.bincount(region)
        for step in range(1, min(SMALL_REGION, len(ids))):
            a = np.flatnonzero((region[step:] == region[:-step])
                               & ((sizes[region[step:]] <= SMALL_REGION) | (step <= 2)))
            yield pairs(ids, values, a, a + step)
        starts = np.flatnonzero(new)
        for k in np.flatnonzero(sizes > SMALL_REGION):
            members = np.arange(starts[k], starts[k] + sizes[k])
            hub = members[centre(values[members])]
            yield pairs(ids, values, np.full(len(members) - 1, hub), members[members != hub])
        for k in {0, len(sizes) - 1} if edge else ():
            hub = ids[starts[k] + centre(values[starts[k]:starts[k] + sizes[k]])]
            name = head[starts[k]].astype(np.uint8).tobytes()
            yield batch_of(np.array([hub]), np.array([hub]), np.array([1.0]), name)
        partly = sizes > SMALL_REGION
        if edge:
            partly[[0, -1]] = True
        crowded = ids[partly[region]]
        yield batch_of(crowded, crowded, np.ones(len(crowded)), CROWDED)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= REGION_PART:
            yield from work(pa.Table.from_batches(held), True)
            held = []
    if held:
        yield from work(pa.Table.from_batches(held), True)


def candidate_pairs(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs a < b of doc_ids that are likely alike, with their agreement, and
    the doc_ids that may have more partners in their region."""
    trees = signatures.mapInArrow(_grow_trees, "tree int, turned binary, doc_id long")
    found = written(trees.repartitionByRange("tree", "turned").sortWithinPartitions("tree", "turned")
                    .mapInArrow(_neighbours, "a long, b long, agreement double, region binary"), "near-candidates")
    # Parts of one region in different tasks meet through their central documents.
    hubs = found.filter(F.col("region") != F.lit(CROWDED)).select("region", "a").distinct()
    first = hubs.groupBy("region").agg(F.min("a").alias("first"))
    between = (hubs.join(first, "region").filter("a != first")
               .select(F.col("first").alias("a"), F.col("a").alias("b"), F.lit(LEAST_AGREEMENT).alias("agreement")))
    pairs = (found.filter("region IS NULL").select("a", "b", "agreement").unionAll(between)
             .groupBy("a", "b").agg(F.max("agreement").alias("agreement")))
    return pairs, found.filter(F.col("region") == F.lit(CROWDED)).select(F.col("a").alias("doc_id")).distinct()


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int32)
    for batch in _parts(batches):
        hashes, _ = shingle_sets(batch["text"])
        counts += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts)).astype(np.int32)
    slices = counts.reshape(-1, 1 << SLICE_BITS)
    some = np.flatnonzero(slices.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([squeezed(slices[k]) for k in some], pa.binary())],
                                     names=["slice", "counts"])


def _add_counts(rows: pa.Table) -> pa.Table:
    total = np.zeros(1 << SLICE_BITS, dtype=np.int32)
    for counts in rows["counts"]:
        total += unsqueezed(counts.as_py(), len(total), np.int32)
    return pa.table({"slice": rows["slice"][:1], "counts": pa.array([squeezed(total)], pa.binary())})


def _rarest_shingles(counts: np.ndarray, least_percent: int):
    """The shingles of each text that come first if rare ones lead, as far as
    a text that is alike must share one of them. ``place`` counts from 0;
    ``leads`` tells those that a text as long or longer must share one of."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            hashes, bounds = shingle_sets(batch["text"])
            doc = np.repeat(np.arange(len(batch)), np.diff(bounds))
            size = np.diff(bounds)[doc]
            held = counts[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            order = np.lexsort((hashes, held, doc))
            place = np.arange(len(doc)) - bounds[doc]
            first = (100 * (size - place) >= least_percent * size) & (held[order] > 1)
            hashes, doc, size, place = hashes[order][first], doc[first], size[first], place[first]
            leads = (100 + least_percent) * (size - place) >= 2 * least_percent * size
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch["doc_id"].take(pa.array(doc)), batch["component"].take(pa.array(doc)),
                 pa.array(size.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(leads)],
                names=["shingle", "doc_id", "component", "size", "place", "leads"])
    return run


def pairs_between_groups(texts: DataFrame, least_percent: int) -> DataFrame:
    """Every pair a < b of ``texts`` (doc_id, component, text) in different
    components that can be alike, and few others.

    Shingles are put in one order for all texts, rare ones first. From the
    place of the first shingle that two texts share follows how many they can
    share at most. In the list of texts that hold a shingle, the largest
    component isn't compared with itself, so that a list may be long.
    """
    counted = (texts.select("text").mapInArrow(_count_shingles, "slice int, counts binary")
               .groupBy("slice").applyInArrow(_add_counts, "slice int, counts binary").collect())
    counts = np.zeros((1 << COUNT_BITS - SLICE_BITS, 1 << SLICE_BITS), dtype=np.int32)
    for row in counted:
        counts[row["slice"]] = unsqueezed(row["counts"], 1 << SLICE_BITS, np.int32)
    rows = written(texts.select("doc_id", "component", "text").mapInArrow(
        _rarest_shingles(counts.reshape(-1), least_percent),
        "shingle long, doc_id long, component long, size int, place int, leads boolean"), "near-shingles")
    largest = (rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.max("leads").alias("leads"))
               .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("components"),
                                       F.max("leads").alias("leads"))
               .filter("components > 1 AND leads").select("shingle", F.col("most.component").alias("largest")))
    rows = written(rows.join(largest, "shingle").withColumn("apart", F.col("component") != F.col("largest"))
                   .drop("largest"), "near-shingles")

    def meet(short: DataFrame, long: DataFrame) -> DataFrame:
        x, y = short.filter("leads").alias("x"), long.alias("y")
        can = (F.expr("x.shingle = y.shingle AND x.component != y.component")
               & F.expr("x.size < y.size OR (x.size = y.size AND x.doc_id < y.doc_id)")
               & (F.expr("least(x.size - x.place, y.size - y.place)") * (100 + least_percent)
                  >= F.expr("x.size + y.size") * least_percent))
        return x.join(y, can).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))

    return meet(rows.filter("apart"), rows).unionAll(meet(rows.filter("NOT apart"), rows.filter("apart"))).distinct()


def _confirmed(least_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = [shingle_sets(batch[side]) for side in ("text_a", "text_b")]
            sizes = [np.diff(bounds) for _, bounds in sets]
            row = np.concatenate([np.repeat(np.arange(len(batch)), size) for size in sizes])
            hashes = np.concatenate([hashes for hashes, _ in sets])
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            both = np.bincount(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])], minlength=len(batch))
            union = sizes[0] + sizes[1] - both
            alike = pa.array((100 * both >= least_percent * union) & (both > 0))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(alike)
    return run


def near_duplicates(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike.

    Texts are compared with A-Z in lower case. Two documents are linked if the
    shingles they share are at least ``least_percent`` per cent of those that
    either has; groups are what links connect. Returns, per row of ``docs``
    (doc_id, text): doc_id, n_shingles, component_id (smallest doc_id in the
    group), kept (doc_id is that one), text_hash and first (the row stands for
    its group). A text without words has no shingles and is linked with
    nothing. A null doc_id stays alone, with a null component_id, and is kept.
    Rows that repeat a doc_id with another text are documents of their own, and
    may be in different groups; equal rows are first together.

    Documents of equal sets are compared once. Candidates are confirmed on
    full texts in three passes: first each document with its likeliest partner,
    then all candidates between groups that are still apart, then what crowded
    regions may hold besides.
    """
    sets = written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, digest long, signature binary")
        .withColumn("row", F.monotonically_increasing_id()), "near-signatures")
    # Within a class, texts have equal sets; one row stands for it.
    classes = written(sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest", "n_shingles")
                      .agg(F.min(F.struct("doc_id", "text_hash", "row", "signature")).alias("first"))
                      .select("digest", "n_shingles", "first.*"), "near-classes")
    pairs, crowded = candidate_pairs(classes.select(F.col("row").alias("doc_id"), "signature"))
    pairs, crowded = written(pairs, "near-pairs"), written(crowded, "near-crowded")

    # Texts stay where they are while few of them are wanted.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).unionAll(crowded).distinct()
    wanted = written(classes.join(wanted, "row", "left_semi").select("row", F.col("doc_id").alias("id"), "text_hash"), "near-wanted")
    texts = written(docs.select("doc_id", "text").join(
        broadcast_if_small(wanted), (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("text_hash")))
        .select(F.col("row").alias("doc_id"), "text"), "near-texts")

    def confirm(some: DataFrame) -> DataFrame:
        some = written(some.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id")), "near-pairs")
        sides = texts.join(broadcast_if_small(some), "doc_id").groupBy("a", "b").agg(
            *[F.max(F.when(F.col("doc_id") == F.col(side), F.col("text"))).alias(f"text_{side}") for side in "ab"])
        return written(sides.mapInArrow(_confirmed(least_percent), "a long, b long"), "near-links")

    def likeliest(own: str, other: str) -> DataFrame:
        best = pairs.groupBy(own).agg(F.max(F.struct("agreement", (-F.col(other)).alias("other"))).alias("best"))
        return best.select(own, (-F.col("best.other")).alias(other)).select("a", "b")

    links = confirm(likeliest("a", "b").union(likeliest("b", "a")).distinct())
    groups = components(links)

    def group_of(side: str) -> DataFrame:
        return groups.select(F.col("id").alias(side), F.col("component").alias(f"group_{side}"))

    apart = (pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
             .filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    links = links.unionAll(confirm(apart.join(links, ["a", "b"], "left_anti")))
    groups = written(components(links), "near-groups")
    held = (texts.join(crowded, "doc_id", "left_semi").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    groups = written(components(links.unionAll(confirm(pairs_between_groups(held, least_percent)))), "near-groups")

    groups = classes.join(groups.withColumnRenamed("id", "row"), "row").select(
        "digest", "n_shingles", F.struct("doc_id", "text_hash").alias("own"), "component")
    smallest = groups.groupBy("component").agg(F.min("own").alias("least"))
    groups = written(groups.join(smallest, "component").select("digest", "n_shingles", "least"), "near-groups")
    first = written(classes.select("digest", "n_shingles", F.struct("doc_id", "text_hash").alias("own"))
                    .join(groups, ["digest", "n_shingles"], "left")
                    .select("digest", "n_shingles", F.coalesce("least", "own").alias("least")), "near-groups")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    least = F.when(alone, F.struct("doc_id", "text_hash")).otherwise(F.col("least"))
    found = sets.join(first, ["digest", "n_shingles"], "left").withColumn("least", least)
    return found.select("doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"),
                        F.col("doc_id").eqNullSafe(F.col("least.doc_id")).alias("kept"), "text_hash",
                        F.struct("doc_id", "text_hash").eqNullSafe(F.col("least")).alias("first"))
