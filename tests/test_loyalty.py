"""Action-log reports against reference SQL and hand-made rows."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import loyalty as ops
from kestrel.plans import loyalty as plans
from kestrel.session import setting
from tests.conftest import assert_same, duck

CASES = [
    (plans.distinct_users, plans.DISTINCT_USERS_SQL),
    (plans.approx_distinct_users, plans.DISTINCT_USERS_SQL),
    (plans.unrepeated_record_count, plans.UNREPEATED_RECORD_COUNT_SQL),
    (plans.purchase_rate, plans.PURCHASE_RATE_SQL),
    (plans.purchase_rate_by_gender, plans.PURCHASE_RATE_BY_GENDER_SQL),
    (plans.sampled_purchase_rate_by_gender, plans.SAMPLED_PURCHASE_RATE_BY_GENDER_SQL),
    (plans.purchase_rate_by_age_range, plans.PURCHASE_RATE_BY_AGE_RANGE_SQL),
    (plans.loyal_customers, plans.LOYAL_CUSTOMERS_SQL),
    (plans.brand_loyal_customers, plans.BRAND_LOYAL_CUSTOMERS_SQL),
    (plans.loyal_customer_log, plans.LOYAL_CUSTOMER_LOG_SQL),
    (plans.loyal_customer_export_rows, plans.LOYAL_CUSTOMER_EXPORT_SQL),
    (plans.categories_of_items, plans.CATEGORIES_OF_ITEMS_SQL),
    (plans.items_matching_category, plans.ITEMS_MATCHING_CATEGORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir).execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_rows_and_seq(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sample = plans.sampled_user_log(spark, data_dir)
    n = sample.count()
    assert tuple(sample.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).collect()[0]) == (
        (1 if n else None), (n if n else None), n)
    assert_same(sample.drop("seq"), duck(data_dir).execute(plans.SAMPLED_USER_LOG_SQL).fetchall())


def test_samples_partition_the_log(spark, sf001):
    log = plans.user_log(spark, sf001)
    total = 0
    for pick in range(5):
        part = ops.sample_bucket(log, 5, pick, 42, ops.LOG_COLUMNS)
        total += part.count()
        assert part.agg(F.max("seq")).collect()[0][0] == part.count()
    assert total == log.count()


LOG_SCHEMA = "user_id bigint, brand_id int, action int, gender int"


def test_rates_and_loyalty_by_hand(spark):
    # Made-up action-log rows for the test.
    rows = [(1, 1, 0, 0), (1, 1, 2, 0), (2, 1, 0, 0), (3, 1, 2, None)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r.segment: (r.buyers, r.users, r.rate) for r in ops.purchase_rate_by_gender(log).collect()}
    assert got == {"all": (2, 3, 2 / 3), "female": (1, 2, 0.5), "male": (0, 0, None)}
    rows = [(1, "x", 2, 0), (1, "x", 2, 0), (1, "y", 2, 0), (1, "x", 0, 0), (2, "x", 2, 0), (2, "x", 2, 0)]
    log = spark.createDataFrame([(u, 1 if b == "x" else 2, a, g) for u, b, a, g in rows], LOG_SCHEMA)
    assert [r.user_id for r in ops.loyal_customers(log).collect()] == [1]
    assert ops.brand_loyal_customers(log).count() == 0
    assert ops.loyal_customer_log(log).count() == 4


def test_unrepeated_and_items(spark):
    log = spark.createDataFrame([(1, 1, 1, 1), (1, 1, 1, 1), (2, None, 1, 1)], LOG_SCHEMA)
    assert ops.unrepeated_record_count(log, ["user_id", "brand_id"]).collect()[0].records == 1
    items = spark.createDataFrame([(1, "Gyms"), (1, "Pools"), (2, "Home Gyms"), (3, "gyms"), (4, None)],
                                  "item_id bigint, category string")
    assert sorted(r.category for r in ops.categories_of_items(items).collect()) == ["Gyms", "Pools"]
    assert sorted(r.item_id for r in ops.items_matching(items).collect()) == [1, 1, 2]


def test_sampling_app_round_trip(spark, tmp_path, sf001):
    raw = str(tmp_path / "raw")
    plans.user_log(spark, sf001).write.option("header", "true").csv(raw)
    table = plans.run_sampling(spark, raw, str(tmp_path / "sample"), table="sample_rt")
    assert table.columns[0] == "seq"
    assert_same(table.drop("seq"), duck(sf001).execute(plans.SAMPLED_USER_LOG_SQL).fetchall())
    header = open(next((tmp_path / "sample").glob("part-*"))).readline()
    assert header.startswith("seq,user_id")


def test_items_subset_table_is_replaced(spark, sf001):
    items = spark.read.parquet(f"{sf001}/item_categories.parquet")
    first = plans.run_items_subset(spark, items, "items_subset_t").count()
    assert plans.run_items_subset(spark, items, "items_subset_t").count() == first


@pytest.mark.parametrize("query", [plans.loyal_customer_log, plans.loyal_customer_export_rows])
def test_loyal_log_is_streamed_and_not_sorted(spark, sf0001, query):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_loyal_log_holds_no_task_input_in_memory(spark, sf0001):
    """Rows are written to their partitions at once, however many partitions the session asks for."""
    with setting(spark, "spark.sql.shuffle.partitions", "1000"), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        log = plans.loyal_customer_log(spark, sf0001)
        plan = log._jdf.queryExecution().executedPlan().toString()
        assert log.count() > 0
    joined = plan[plan.index("ShuffledHashJoin"):]
    log_exchange = next(line for line in joined.splitlines() if "Exchange" in line)
    assert "hashpartitioning(user_id" in log_exchange and ", 200)" in log_exchange
