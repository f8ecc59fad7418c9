"""Importance resampling against a plain Python version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from kestrel.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = WORD.findall(lower)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def made_up_texts():
    rng = random.Random(3)
    words = ["Apple", "pear's", "x" * 59, "y" * 60, "z" * 61, "é" * 40, "日本語", "É", "7up", "_a_b", "the", "of", "\0", "--"]
    return [rng.choice(" \n,").join(rng.choices(words, k=rng.choice([1, 5, 40, 80]))) for _ in range(300)]


def test_buckets_match_crc32():
    texts = ["", None, "  ", "A", *made_up_texts()]
    bucket, owner, n_words = resampling.word_runs(pa.array(texts), 997)
    for k, text in enumerate(texts):
        words, features = runs(text)
        assert n_words[k] == len(words)
        assert sorted(bucket[owner == k]) == sorted(zlib.crc32(f.encode()) % 997 for f in features)


def test_draw_matches_brute_force(spark):
    texts = [*made_up_texts(), None, "", "a b"]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[6])]
    target = ["the pear of 7up", "apple the of", None]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("rank", F.lit("x"))
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()

    source = Counter(zlib.crc32(f.encode()) % 10000 for _, t in rows for f in runs(t)[1])
    wanted = Counter(zlib.crc32(f.encode()) % 10000 for t in target for f in runs(t)[1])
    s, t = source.total() + 10000, wanted.total() + 10000
    scored = []
    for doc_id, text in rows:
        words, features = runs(text)
        buckets = [zlib.crc32(f.encode()) % 10000 for f in features]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in buckets)
        name = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(features), weight, score, len(words)))
    can = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = can[:len(can) * 20 // 100]
    want = [(*r[:4], k + 1) for k, r in enumerate(drawn)]
    assert sorted(map(tuple, (r for r in got if r["rank"])), key=lambda r: r[4]) == want
    assert sorted((tuple(r[:4]) for r in got), key=str) == sorted((r[:4] for r in scored), key=str)


def test_ties_and_empty_tables(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("v"))
    assert [resampling.highest_threshold(rows, "v", n) for n in (1, 142, 143, 1000)] == [6, 6, 5, 0]
    docs = spark.createDataFrame([(i, "word " * 30) for i in (3, 3, 3, 3)], "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.resample(docs, docs, percent=50).collect()]
    assert sorted(ranks, key=str) == [1, 2, None, None]
    assert resampling.resample(docs.filter("false"), docs).count() == 0
    assert resampling.resample(docs, docs.filter("false")).filter("rank IS NOT NULL").count() == 0
