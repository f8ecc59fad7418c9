"""Keyed tables, upserts, counters and profiles."""

import pytest
from kestrel.plans import keyed as plans
from kestrel.sources.sinks import read_keyed, upsert, upsert_keyed, write_keyed
from tests.conftest import assert_same, duck

CASES = [
    (plans.customer_purchases, plans.CUSTOMER_PURCHASES_SQL),
    (plans.discount_purchases, plans.DISCOUNT_PURCHASES_SQL),
    (plans.customer_shopping_sync, plans.CUSTOMER_SHOPPING_SYNC_SQL),
    (plans.counter_summary, plans.COUNTER_SUMMARY_SQL),
    (plans.append_numbered_counters, plans.APPEND_NUMBERED_COUNTERS_SQL),
    (plans.profile_lookup, plans.PROFILE_LOOKUP_SQL),
    (plans.flatten_profiles, plans.FLATTEN_PROFILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir).execute(sql).fetchall())


KV = "key string, value int"


def test_upsert_overwrites_with_nulls(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], KV)
    updates = spark.createDataFrame([("b", None), ("c", 3)], KV)
    got = sorted(tuple(r) for r in upsert(target, updates, ["key"]).collect())
    assert got == [("a", 1), ("b", None), ("c", 3)]


def test_keyed_upsert_touches_only_updated_keys(spark, tmp_path):
    path = str(tmp_path / "kv")
    write_keyed(spark.createDataFrame([(f"k{i}", i) for i in range(100)], KV), path, ["key"], buckets=8)
    upsert_keyed(spark, path, spark.createDataFrame([("k5", None), ("new", 7)], KV), ["key"], buckets=8)
    rows = {r.key: r.value for r in read_keyed(spark, path).collect()}
    assert len(rows) == 101 and rows["k5"] is None and rows["new"] == 7 and rows["k6"] == 6
    upsert_keyed(spark, path, spark.createDataFrame([("new", 7)], KV), ["key"], buckets=8)
    assert read_keyed(spark, path).count() == 101


def test_one_customers_update_rewrites_one_bucket(spark, tmp_path):
    path, keys = tmp_path / "purchases", ["cust_id", "shopping_id"]
    rows = [(str(c), str(s), 1.0) for c in range(40) for s in range(5)]
    layout = {"buckets": 8, "files_per_bucket": 2, "bucket_by": ["cust_id"]}
    schema = "cust_id string, shopping_id string, price double"
    write_keyed(spark.createDataFrame(rows, schema), str(path), keys, **layout)
    before = {f for f in path.rglob("*.parquet")}
    updates = spark.createDataFrame([("7", str(s), 0.5) for s in range(5)], schema)
    upsert_keyed(spark, str(path), updates, keys, **layout)
    assert len({f.parent for f in path.rglob("*.parquet") if f not in before}) == 1
    prices = {(r.cust_id, r.shopping_id): r.price for r in read_keyed(spark, str(path)).collect()}
    assert len(prices) == 200 and {k[0] for k, price in prices.items() if price == 0.5} == {"7"}


def test_counters_are_not_idempotent(spark, tmp_path, sf001):
    path = str(tmp_path / "counters")
    write_keyed(spark.read.parquet(f"{sf001}/counters.parquet"), path, ["key"])
    first = plans.run_append_counters(spark, path).count()
    # 39 rows: key40 exists and is overwritten, key41 is new; then key41 again and key42.
    assert first == 40
    assert plans.run_append_counters(spark, path).count() == 41


def test_customer_sync_rerun_gives_same_table(spark, tmp_path, sf001):
    target = str(tmp_path / "sync")
    args = (f"{sf001}/customer_info.parquet", f"{sf001}/shopping_info.parquet", target)
    once = sorted(tuple(r) for r in plans.run_customer_sync(spark, *args).collect())
    twice = sorted(tuple(r) for r in plans.run_customer_sync(spark, *args).collect())
    assert once == twice


def test_lookup_filter_reaches_scan(spark, sf001):
    plan = plans.profile_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(first_name), EqualTo(first_name,Talo)]" in plan
