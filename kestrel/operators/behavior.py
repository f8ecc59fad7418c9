"""Shopper clickstream: cleaning and behaviour reports.

Behaviour codes: 1 view, 2 favourite, 3 add to cart, 4 purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.hashing import md5_bucket, seeded_text
from kestrel.operators.ranking import top_k, with_sequence

VIEW, FAVOURITE, CART, PURCHASE = 1, 2, 3, 4
RAW_COLUMNS = ["user_id", "item_id", "behavior_type", "item_category", "time"]
CLEAN_COLUMNS = ["id", "uid", "item_id", "behavior_type", "item_category", "visit_date", "county"]


def visit_date(time_col):
    """The first ten characters of the time text as a yyyy-MM-dd date, else null."""
    head = F.substring(time_col, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))


def label_lookup(labels: DataFrame, column: str, n: int) -> DataFrame:
    """The first ``n`` values of ``column`` in byte order, indexed 0..n-1.

    At most ``n`` rows by construction, so it is always safe to broadcast.
    """
    first = labels.select(column).orderBy(column).limit(n)
    return first.select(column, (F.row_number().over(Window.orderBy(column)) - 1).alias("_label_idx"))


def assign_label(df: DataFrame, labels: DataFrame, column: str, n: int, seed: int,
                 key_columns: list[str], out: str) -> DataFrame:
    """Give every row one of ``n`` labels, uniformly, by a seeded MD5 bucket
    of ``key_columns``; equal keys always get the same label."""
    bucket = md5_bucket(seeded_text(seed, *key_columns), n)
    lookup = label_lookup(labels, column, n).withColumnRenamed(column, out)
    return (df.withColumn("_label_idx", bucket)
            .join(F.broadcast(lookup), "_label_idx", "left").drop("_label_idx"))


def clean_behavior(raw: DataFrame, counties: DataFrame, seed: int = 42, n_counties: int = 20) -> DataFrame:
    """Drop the geohash, cut the time to a date, number the rows 1..N and
    give each row a county drawn from the first ``n_counties`` county names."""
    return with_county(with_sequence(raw.select(*RAW_COLUMNS), "id"), counties, seed, n_counties).select(*CLEAN_COLUMNS)


def with_county(raw: DataFrame, counties: DataFrame, seed: int = 42, n_counties: int = 20) -> DataFrame:
    """Clickstream rows with a date and a county, for reports that need no row numbers."""
    labelled = assign_label(raw, counties, "county", n_counties, seed, RAW_COLUMNS, "county")
    return (labelled.withColumn("visit_date", visit_date(F.col("time"))).withColumnRenamed("user_id", "uid")
            .drop("time"))


def views_by_county(behavior: DataFrame) -> DataFrame:
    """View rows per county, as ``scan``."""
    return (behavior.filter(F.col("behavior_type") == VIEW)
            .groupBy("county").agg(F.count(F.lit(1)).alias("scan")))


def top_items_on_day(behavior: DataFrame, day: int = 2, k: int = 3,
                     date_col: str = "visit_date") -> DataFrame:
    """Items bought most often on day-of-month ``day``, any month or year."""
    bought = behavior.filter((F.col("behavior_type") == PURCHASE)
                             & (F.dayofmonth(date_col) == day))
    counts = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("purchases"))
    ranked = top_k(counts, [F.col("purchases").desc(), F.col("item_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "item_id", "purchases")


def activity_of_users_who(behavior: DataFrame, behavior_type: int = FAVOURITE,
                          user_col: str = "uid") -> DataFrame:
    """Every row of the users having at least one row of ``behavior_type``.

    A semi join: the qualifying users are a distinct key set, aggregated map
    side before the shuffle, so a very active user adds one key, not its rows.
    """
    users = behavior.filter(F.col("behavior_type") == behavior_type).select(user_col).distinct()
    return behavior.join(users, user_col, "left_semi")


def behavior_histogram(behavior: DataFrame) -> DataFrame:
    """Rows per behaviour type (null and unknown codes are groups too)."""
    return behavior.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("actions"))


def behavior_by_month(behavior: DataFrame) -> DataFrame:
    """Rows per two-digit month and behaviour type, years merged."""
    return (behavior.groupBy(F.date_format("visit_date", "MM").alias("month"), "behavior_type")
            .agg(F.count(F.lit(1)).alias("actions")))


def top_categories(behavior: DataFrame, k: int = 10) -> DataFrame:
    """Categories with the most purchase rows."""
    counts = (behavior.filter(F.col("behavior_type") == PURCHASE)
              .groupBy("item_category").agg(F.count(F.lit(1)).alias("purchases")))
    ranked = top_k(counts, [F.col("purchases").desc(), F.col("item_category").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "item_category", "purchases")


def purchases_by_county(behavior: DataFrame) -> DataFrame:
    """Purchase rows per county."""
    return (behavior.filter(F.col("behavior_type") == PURCHASE)
            .groupBy("county").agg(F.count(F.lit(1)).alias("purchases")))


def category_conversion(raw: DataFrame) -> DataFrame:
    """Per item category, how many of its viewers saved or carted an item of it
    and how many bought one. Each user counts once per category."""
    def did(*codes: int) -> F.Column:
        return F.coalesce(F.max(F.col("behavior_type").isin(*codes)), F.lit(False))

    users = (raw.groupBy("item_category", "user_id")
             .agg(did(VIEW).alias("viewed"), did(FAVOURITE, CART).alias("interested"), did(PURCHASE).alias("bought"))
             .filter("viewed"))
    counts = users.groupBy("item_category").agg(F.count(F.lit(1)).alias("viewers"), F.count_if("interested").alias("interested"),
                                                F.count_if("bought").alias("buyers"))
    return counts.withColumn("rate", F.col("buyers") / F.col("viewers"))


def county_map_points(counts: DataFrame, geo: DataFrame) -> DataFrame:
    """Purchases per county with coordinates and ``degree = 15 - n / 20``.

    The coordinate table is a fixed lookup with one row per county, so it is
    broadcast; counties missing from it keep null coordinates.
    """
    joined = counts.join(F.broadcast(geo.select("county", "lon", "lat")), "county", "left")
    return joined.select("county", "purchases", "lon", "lat",
                         (F.lit(15.0) - F.col("purchases") / F.lit(20.0)).alias("degree"))
