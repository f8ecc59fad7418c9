"""Clickstream preparation and reports against reference SQL."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import behavior as ops
from kestrel.operators.ranking import with_sequence
from kestrel.plans import behavior as plans
from tests.conftest import assert_same, duck

CASES = [
    (plans.views_by_county, plans.VIEWS_BY_COUNTY_SQL),
    (plans.top_items_on_day, plans.TOP_ITEMS_ON_DAY_SQL),
    (plans.behavior_histogram, plans.BEHAVIOR_HISTOGRAM_SQL),
    (plans.behavior_by_month, plans.BEHAVIOR_BY_MONTH_SQL),
    (plans.top_purchase_categories, plans.TOP_PURCHASE_CATEGORIES_SQL),
    (plans.purchases_by_county, plans.PURCHASES_BY_COUNTY_SQL),
    (plans.county_map_points, plans.COUNTY_MAP_POINTS_SQL),
    (plans.category_conversion, plans.CATEGORY_CONVERSION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir).execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_preparation_rows_and_ids(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prepared = plans.prepared_behavior(spark, data_dir)
    assert prepared.columns == ops.CLEAN_COLUMNS
    ids = prepared.agg(F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id")).collect()[0]
    n = ids[0]
    assert tuple(ids) == (n, n, 1, n)
    assert_same(prepared.drop("id"), duck(data_dir).execute(plans.PREPARED_BEHAVIOR_SQL).fetchall())
    fav = plans.favourite_user_activity(spark, data_dir)
    assert_same(fav.drop("id"), duck(data_dir).execute(plans.FAVOURITE_USER_ACTIVITY_SQL).fetchall())
    export = plans.favourite_activity_export_rows(spark, data_dir)
    assert dict(export.dtypes)["id"] == "string"
    assert_same(export.drop("id"), duck(data_dir).execute(plans.FAVOURITE_ACTIVITY_EXPORT_SQL).fetchall())


def test_sequence_is_gap_free_under_any_partitioning(spark):
    df = spark.range(0, 1000, 1, 7).filter("id % 3 != 0")
    seq = with_sequence(df, "seq").agg(F.min("seq"), F.max("seq"), F.countDistinct("seq"), F.count("*"))
    assert tuple(seq.collect()[0]) == (1, 666, 666, 666)
    empty = with_sequence(spark.range(0, 10, 1, 3).filter("id < 0"), "seq")
    assert empty.count() == 0


def test_favourite_users_and_map_points(spark):
    # Made-up clickstream rows for the test.
    rows = [(1, "u1", "i", 2, "c", None, "A"), (2, "u1", "i", 1, "c", None, "A"),
            (3, "u2", "i", 4, "c", None, "B"), (4, "u3", "i", 2, "c", None, "Z")]
    df = spark.createDataFrame(rows, "id bigint, uid string, item_id string, behavior_type int, "
                                     "item_category string, visit_date date, county string")
    assert sorted(r.id for r in ops.activity_of_users_who(df).collect()) == [1, 2, 4]
    counts = spark.createDataFrame([("Q", 400)], "county string, purchases bigint")
    geo = spark.createDataFrame([("A", 1.0, 2.0)], "county string, lon double, lat double")
    row = ops.county_map_points(counts, geo).collect()[0]
    assert (row.lon, row.lat, row.degree) == (None, None, -5.0)


def test_preparation_app_round_trip(spark, tmp_path, sf001):
    raw_csv = str(tmp_path / "raw")
    geo_csv = str(tmp_path / "geo")
    spark.read.parquet(f"{sf001}/user_behavior.parquet").write.option("header", "true").csv(raw_csv)
    spark.read.parquet(f"{sf001}/county_geo.parquet").write.option("header", "true").csv(geo_csv)
    table = plans.run_preparation(spark, raw_csv, geo_csv, str(tmp_path / "clean"), "behavior_rt")
    assert table.columns == ops.CLEAN_COLUMNS
    got = table.drop("id")
    assert_same(got, duck(sf001).execute(plans.PREPARED_BEHAVIOR_SQL.replace(
        "FROM user_behavior)", "FROM user_behavior)")).fetchall())
    scan = plans.run_views_by_county(spark, "behavior_rt", "scan_rt")
    assert_same(scan, duck(sf001).execute(plans.VIEWS_BY_COUNTY_SQL).fetchall())


def test_reports_scan_the_clickstream_at_most_twice(spark, sf0001):
    for report, scans in ((plans.views_by_county, 1), (plans.behavior_histogram, 2), (plans.behavior_by_month, 2),
                          (plans.top_purchase_categories, 2), (plans.purchases_by_county, 2)):
        plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert sum("FileScan" in line and "behavior_type" in line for line in plan.splitlines()) <= scans
