"""The Merkle manifest against a plain Python tree."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(digests, arity):
    """Root of a tree, and for each leaf the digests beside its way up."""
    proofs, members = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for start in range(0, len(digests), arity):
            run = range(start, min(start + arity, len(digests)))
            for node in run:
                for i in members[node]:
                    proofs[i] += "".join(digests[k] for k in run if k != node)
        cuts = range(0, len(digests), arity)
        digests, members = ([digest(*digests[k:k + arity]) for k in cuts],
                            [sum(members[k:k + arity], []) for k in cuts])
    return digests[0], proofs


def rows():
    made = [(i, None if i % 7 == 0 else f"h{i % 3}", f"text {i}\n" * (i % 5)) for i in range(100)]
    return [*made, (200, "", None), (201, "é", "alone"), (202, "Z", "x"), (203, "Z", "y"), (None, "h1", "no id"), made[4], made[4]]


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_manifest_matches_a_plain_tree(spark, arity):
    docs = spark.createDataFrame(rows(), "id long, host string, text string").repartition(5)
    docs = docs.withColumn("tree", F.lit(1)).withColumn("digest", F.lit("x"))
    found = merkle.manifest(docs, "id", "host", ["id", "text"], ["tree"], arity).select(
        "id", "tree", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")),
        merkle.folded_root(F.col("leaf"), F.col("path")), merkle.folded_root(F.lit("00"), F.col("path")))

    trees = defaultdict(list)
    for i, host, text in rows():
        trees[host].append((i is not None, i or 0, leaf(i, text), i))
    hosts = sorted(trees, key=lambda h: (h is not None, (h or "").encode()))
    grown = {host: plain_tree([d for _, _, d, _ in sorted(trees[host], key=lambda n: n[:3])], arity) for host in hosts}
    root, upper = plain_tree([grown[host][0] for host in hosts], arity)
    want = []
    for host, beyond in zip(hosts, upper):
        subroot, proofs = grown[host]
        want += [(i, 1, d, subroot, root, digest(proof + beyond), root)
                 for (_, _, d, i), proof in zip(sorted(trees[host], key=lambda n: n[:3]), proofs)]
    got = [tuple(row) for row in found.collect()]
    assert sorted(map(str, [row[:7] for row in got])) == sorted(map(str, want))
    assert all(row[7] != root for row in got)


def test_small_manifests(spark):
    docs = spark.createDataFrame([(1, "h", "t")], "id long, host string, text string")
    only = merkle.manifest(docs, "id", "host", ["text"]).first()
    assert only["root"] == only["subroot"] == only["leaf"] == leaf("t") and only["path"] == []
    assert merkle.manifest(docs.filter("false"), "id", "host", ["text"]).count() == 0
    with pytest.raises(ValueError):
        merkle.manifest(docs, "id", "host", ["text"], arity=1)
