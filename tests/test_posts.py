"""Post reports against reference SQL; tokens and hashed features against
a brute-force version; archive and collection streams."""

import re
import struct

import pytest
from pyspark.sql import functions as F

from kestrel.operators import posts as ops
from kestrel.plans import posts as plans


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[4 * n:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h = ((h ^ (h >> 16)) * 0x85EBCA6B) & 0xFFFFFFFF
    h = ((h ^ (h >> 13)) * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def brute_tokens(text):
    text = (text or "").lower()
    if text == "":
        return [""]
    pieces = re.split("[ \t\n\x0b\x0c\r]", text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_tokens_and_hashed_features_brute_force(spark, odd):
    posts = plans.posts(spark, odd)
    texts = {r.id: r.text for r in posts.select("id", "text").collect()}
    tokens = {r.id: r.tokens for r in plans.tokenize_posts(spark, odd).collect()}
    assert tokens.keys() == texts.keys()
    for i, text in texts.items():
        assert tokens[i] == brute_tokens(text), text
    for r in plans.hashed_post_features(spark, odd).collect():
        want = {}
        for t in tokens[r.id]:
            j = murmur3_32(t.encode("utf-8")) % 128
            want[j] = want.get(j, 0) + 1
        got = {int(j): v for j, v in zip(r.features.indices, r.features.values)}
        assert got == want


def test_language_share_rounds_half_up(spark):
    top = spark.createDataFrame([(1, "a", 5), (2, "b", 155)], "rank int, lang string, posts bigint")
    got = {r.lang: r.pct for r in ops.language_share(top).collect()}
    assert got == {"a": 3.13, "b": 96.88}
    top = spark.createDataFrame([(1, "x", 30), (2, "y", 10)], "rank int, lang string, posts bigint")
    assert {r.lang: r.pct for r in ops.language_share(top).collect()} == {"x": 75.0, "y": 25.0}


def test_preview_sorts_no_texts(spark, sf0001):
    plan = plans.preview_posts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    sort = next(line for line in plan.splitlines() if "TakeOrderedAndProject" in line)
    assert "text" not in sort
