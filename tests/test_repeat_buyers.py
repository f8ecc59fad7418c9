"""Repeat buyers: who is scored, what scores may depend on, and how good they are."""

import hashlib

from pyspark.sql import functions as F

from kestrel.operators import repeat_buyers as ops
from kestrel.plans import repeat_buyers as plans


def test_scores_beat_or_match_the_plain_share(spark, sf001):
    rows = plans.repeat_buyer_prediction(spark, sf001).collect()
    log = spark.read.parquet(f"{sf001}/user_log.parquet").filter("action = 2")
    month = F.col("month").cast("int")
    assert len(rows) == log.filter(month < 11).select("user_id").distinct().count()
    again = {r.user_id for r in log.filter(month == 11).select("user_id").distinct().collect()}
    for r in rows:
        assert r.bought_again == (r.user_id in again) and 0 <= r.score <= 1
        assert r.held_out == (int(hashlib.md5(f"42:{r.user_id}".encode()).hexdigest()[:8], 16) % 5 == 0)
    held, known = [r for r in rows if r.held_out], [r for r in rows if not r.held_out]
    share = sum(r.bought_again for r in known) / len(known)
    error = sum((r.score - r.bought_again) ** 2 for r in held)
    assert error <= 1.05 * sum((share - r.bought_again) ** 2 for r in held)


def test_features_ignore_the_month_to_predict(spark):
    # Made-up log rows for the test.
    rows = [(1, "9", 2), (1, "10", 0), (1, "x", 2), (2, "11", 2), (3, "5", 0), (None, "5", 2)]
    schema = "user_id long, month string, action int"
    before = ops.earlier_buyers(spark.createDataFrame(rows, schema)).collect()
    after = ops.earlier_buyers(spark.createDataFrame([*rows, (1, "11", 2), (1, "12", 2)], schema)).collect()
    assert [r.user_id for r in before] == [r.user_id for r in after] == [1]
    assert (before[0].bought_again, after[0].bought_again) == (False, True)
    assert all(before[0][f] == after[0][f] for f in ops.FEATURES)
