"""A Merkle manifest of a dataset: one root digest for all of it, and for each
record the digests that prove it belongs to that root.

Each group of records (all from one source, say) has a tree, and the roots of
these trees are the leaves of one more. Nodes of a level are numbered, so the
index of each sibling follows from a node's own: a level joins itself once per
sibling, and the first node of each run of siblings emits their parent.
Built-in Spark expressions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.ordering import number_in_groups, written

# What stands left and right of a node among its siblings, digests as hex text.
PATH_TYPE = "array<struct<left: string, right: string>>"

# A node alone on its level ends its tree; any other has a parent.
IS_ROOT, HAS_PARENT = "place = 0 AND right = ''", "place > 0 OR right != ''"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record, as lower-case hex text. Each value counts as its
    length in UTF-8 bytes, a colon and itself; a null one as ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda digest, at: F.sha2(F.concat(at["left"], digest, at["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def _climb(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Every level of the trees over ``nodes`` (tree, place, digest), the
    lowest first, with what stands left and right of a node among its siblings.

    Levels are written to the shared checkpoint folder. The driver sees the
    largest place only. Further columns stay with the lowest level.
    """
    levels, length = [], None
    slot = F.col("place") % arity
    while True:
        joined, others = nodes, []
        for shift in range(1, arity):
            sibling = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + (slot + shift) % arity
            other = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"digest_{shift}"))
            joined = joined.withColumn("sibling", sibling).join(other, ["tree", "sibling"], "left").drop("sibling")
            others.append((slot + shift >= arity, F.coalesce(f"digest_{shift}", F.lit(""))))
        sides = {"left": F.concat(*[F.when(before, digest).otherwise("") for before, digest in others]),
                 "right": F.concat(*[F.when(before, "").otherwise(digest) for before, digest in others])}
        level = written(joined.select(*nodes.columns, *[side.alias(name) for name, side in sides.items()]), "merkle")
        levels.append(level)
        length = length or (level.agg(F.max("place")).first()[0] or 0) + 1
        if length == 1:
            return levels
        length = -(-length // arity)
        nodes = level.filter(HAS_PARENT).filter(slot == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.sha2(F.concat("digest", "right"), 256).alias("digest"))


def _descend(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The lowest of ``levels`` with each node's path: its siblings, then its
    parent's path. ``above`` has the path of each tree's own root, and columns
    that hold for the whole tree."""
    known = None
    for level in reversed(levels):
        found = level.filter(IS_ROOT).drop("left", "right").join(above, "tree")
        if known is not None:
            parents = known.drop("digest").withColumnRenamed("place", "parent").withColumnRenamed("path", "beyond")
            path = F.concat(F.array(F.struct("left", "right")), "beyond")
            below = level.filter(HAS_PARENT).withColumn("parent", F.floor(F.col("place") / arity)).join(parents, ["tree", "parent"])
            found = found.unionByName(below.withColumn("path", path).drop("left", "right", "parent", "beyond"))
        known = written(found, "merkle") if level is not levels[0] else found
    return known


def manifest(docs: DataFrame, key: str, group: str, columns: list[str], kept: list[str] | None = None,
             arity: int = 3) -> DataFrame:
    """The digests that tie each row of ``docs`` to one root of them all.

    A row's leaf is the ``record_digest`` of ``columns``. The leaves of one
    ``group`` ascend by ``key``; while several nodes remain, each ``arity``
    consecutive ones (the last run may be shorter) become the digest of theirs
    together. The roots of the groups, in the order of ``group``, form one more
    tree. Returns key, the columns named by ``kept``, leaf, subroot, root and
    path, for ``folded_root`` and ``proof_digest``.

    A null group or key is one of its own and comes first. Rows of equal key
    ascend by leaf, so repeated rows make repeated leaves. An empty table has
    an empty manifest. Other columns may have any name.
    """
    if arity < 2:
        raise ValueError("a run of siblings needs at least two places")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), F.struct(F.col(key).alias("key"), *(kept or [])).alias("row"),
                         F.col(key).alias("key"), record_digest(*map(F.col, columns)).alias("digest"))
    levels = _climb(number_in_groups(leaves, "tree", ["key", "digest"], "place").drop("key"), arity)
    roots = reduce(DataFrame.unionAll, [level.filter(IS_ROOT).select("tree", "digest") for level in levels])
    groups = number_in_groups(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"),
                              "tree", ["group"], "place")
    upper = _climb(groups, arity)
    total = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PATH_TYPE).alias("path"))
    above = _descend(upper, total, arity).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    rows = _descend(levels, above, arity)
    return rows.select(F.col("row.key").alias(key), *[F.col("row")[name].alias(name) for name in kept or []],
                       F.col("digest").alias("leaf"), "subroot", "root", "path")
