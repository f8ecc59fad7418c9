"""Marketplace action log: sampling, distinct users, purchase rates and
loyal customers; item category subsets.

Action codes: 0 click, 1 add to cart, 2 purchase, 3 follow.
Gender codes: 0 female, 1 male, 2 or null unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.hashing import md5_bucket, seeded_text
from kestrel.operators.ranking import with_sequence

PURCHASE = 2
LOG_COLUMNS = ["user_id", "item_id", "cat_id", "merchant_id", "brand_id", "month", "day",
               "action", "age_range", "gender", "province"]
RECORD_KEY = ["user_id", "item_id", "cat_id", "merchant_id", "brand_id", "month", "day", "action"]


def sample_bucket(log: DataFrame, n: int = 50, pick: int = 0, seed: int = 42,
                  columns: list[str] | None = None) -> DataFrame:
    """Rows whose seeded MD5 bucket of all their values equals ``pick``,
    numbered 1..M as ``seq``. Equal rows share a bucket; the ``n`` picks
    partition the log."""
    columns = columns or log.columns
    kept = log.filter(md5_bucket(seeded_text(seed, *columns), n) == pick)
    numbered = with_sequence(kept, "seq")
    return numbered.select("seq", *columns)


def distinct_users(log: DataFrame) -> DataFrame:
    """Exact number of distinct non-null user ids."""
    return log.agg(F.count_distinct("user_id").alias("users"))


def approx_distinct_users(log: DataFrame) -> DataFrame:
    """Estimated distinct users from one theta sketch: exact up to several
    thousand users, about 1% off beyond."""
    return log.agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 14)).alias("users"))


def unrepeated_record_count(log: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Number of records (by ``key``, nulls equal) occurring exactly once."""
    groups = log.groupBy(*(key or RECORD_KEY)).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count(F.when(F.col("n") == 1, 1)).alias("records"))


def _user_flags(log: DataFrame) -> DataFrame:
    """One row per user with what the rate reports need; a single shuffle by
    user id, combined map side, so a very active user costs one row."""
    buy = F.col("action") == PURCHASE
    return log.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(buy).alias("bought"),
        F.max(F.col("gender") == 0).alias("female"),
        F.max((F.col("gender") == 0) & buy).alias("female_bought"),
        F.max(F.col("gender") == 1).alias("male"),
        F.max((F.col("gender") == 1) & buy).alias("male_bought"))


def _count_true(c: str):
    return F.count(F.when(F.col(c), 1))


def purchase_rate(log: DataFrame) -> DataFrame:
    """Distinct buyers over distinct users."""
    users = _user_flags(log).agg(_count_true("bought").alias("buyers"),
                                 F.count(F.lit(1)).alias("users"))
    return users.select("buyers", "users",
                        F.try_divide(F.col("buyers").cast("double"), F.col("users")).alias("rate"))


def purchase_rate_by_gender(log: DataFrame) -> DataFrame:
    """The purchase rate for all users, women and men: three labelled rows.
    Unknown gender counts only in 'all'."""
    totals = _user_flags(log).agg(
        _count_true("bought").alias("all_b"), F.count(F.lit(1)).alias("all_u"),
        _count_true("female_bought").alias("female_b"), _count_true("female").alias("female_u"),
        _count_true("male_bought").alias("male_b"), _count_true("male").alias("male_u"))
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(f"{s}_b").alias("buyers"), F.col(f"{s}_u").alias("users"))
        for s in ("all", "female", "male")])).alias("r")).select("r.*")
    return rows.withColumn("rate", F.try_divide(F.col("buyers").cast("double"), F.col("users")))


def purchase_rate_by(log: DataFrame, segment: str = "age_range") -> DataFrame:
    """Purchase rate per value of ``segment`` (null is a segment too): users
    are the distinct users with rows in the segment, buyers those with a
    purchase row there. Two shuffles, each combined map side first."""
    per_user = (log.filter(F.col("user_id").isNotNull()).groupBy(segment, "user_id")
                .agg(F.max(F.col("action") == PURCHASE).alias("bought")))
    rates = per_user.groupBy(segment).agg(_count_true("bought").alias("buyers"),
                                          F.count(F.lit(1)).alias("users"))
    return rates.withColumn("rate", F.try_divide(F.col("buyers").cast("double"), F.col("users")))


def loyal_customers(log: DataFrame, more_than: int = 2) -> DataFrame:
    """Users with more than ``more_than`` purchase rows."""
    return (log.filter(F.col("action") == PURCHASE).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("purchases")).filter(F.col("purchases") > more_than))


def brand_loyal_customers(log: DataFrame, more_than: int = 2) -> DataFrame:
    """(user, brand) pairs with more than ``more_than`` purchase rows."""
    return (log.filter(F.col("action") == PURCHASE).groupBy("user_id", "brand_id")
            .agg(F.count(F.lit(1)).alias("purchases")).filter(F.col("purchases") > more_than))


def loyal_customer_log(log: DataFrame, more_than: int = 2) -> DataFrame:
    """Every row, of any action, of the loyal users. A task holds the ids of its
    loyal users in memory and streams the log past them, rather than sort it.

    Up to a number of partitions, Spark writes each exchanged row to its
    partition at once. With more, a task would first hold all its rows in memory.
    """
    most = int(log.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    by_user = log.repartition(most, "user_id")
    loyal = loyal_customers(by_user, more_than).select("user_id")
    return by_user.join(loyal.hint("shuffle_hash"), "user_id").select(*log.columns)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; numbers in plain decimal, nulls kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def categories_of_items(items: DataFrame, prefix: str = "Gyms") -> DataFrame:
    """Categories of every row of the items having a category that starts
    with ``prefix`` (case-sensitive, untrimmed)."""
    hits = items.filter(F.col("category").startswith(prefix)).select("item_id").distinct()
    return items.join(hits, "item_id", "left_semi").select("category")


def items_matching(items: DataFrame, text: str = "Gyms") -> DataFrame:
    """Every row of the items having a category that contains ``text``."""
    hits = items.filter(F.col("category").contains(text)).select("item_id").distinct()
    return (items.join(hits, "item_id", "left_semi")
            .select("item_id", F.col("category").alias("item_category")))
