"""Action-log jobs: seeded sampling, distinct users, purchase rates, loyal
customers and their export; item category subsets."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kestrel import schemas
from kestrel.operators import loyalty as ops
from kestrel.sources.sinks import ensure_table, export_jdbc, overwrite_table, write_delimited
from kestrel.sources.tables import external_table, read_csv, read_table


def user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_log")


def sampled_user_log(spark: SparkSession, data_dir: str, n: int = 50, pick: int = 0,
                     seed: int = 42) -> DataFrame:
    return ops.sample_bucket(user_log(spark, data_dir), n, pick, seed, ops.LOG_COLUMNS)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_users(read_table(spark, data_dir, "user_log", ["user_id"]))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_users(read_table(spark, data_dir, "user_log", ["user_id"]))


def unrepeated_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unrepeated_record_count(user_log(spark, data_dir))


def purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_rate(user_log(spark, data_dir))


def purchase_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_rate_by_gender(user_log(spark, data_dir))


def purchase_rate_by_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate of each age range of the action log."""
    return ops.purchase_rate_by(read_table(spark, data_dir, "user_log", ["user_id", "action", "age_range"]))


def sampled_purchase_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = ops.sample_bucket(user_log(spark, data_dir), 50, 0, 42, ops.LOG_COLUMNS)
    return ops.purchase_rate_by_gender(sample)


def loyal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.loyal_customers(user_log(spark, data_dir))


def brand_loyal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.brand_loyal_customers(user_log(spark, data_dir))


def loyal_customer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.loyal_customer_log(user_log(spark, data_dir))


def loyal_customer_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the export job stores and sends: every column as text."""
    return ops.as_text(loyal_customer_log(spark, data_dir))


def categories_of_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.categories_of_items(read_table(spark, data_dir, "item_categories"))


def items_matching_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.items_matching(read_table(spark, data_dir, "item_categories"))


def run_sampling(spark: SparkSession, raw_csv: str, output: str, n: int = 50, pick: int = 0,
                 seed: int = 42, table: str = "user_log_sample") -> DataFrame:
    """Application body: read the raw CSV log (header skipped, unparsable
    numbers as null), keep one seeded bucket, number it, write it as CSV
    with a header and register an external table over the folder."""
    raw = read_csv(spark, raw_csv, schemas.USER_LOG, header=True)
    sample = ops.sample_bucket(raw, n, pick, seed, ops.LOG_COLUMNS)
    write_delimited(sample, output, sep=",", header=True)
    out_schema = schemas.flat("seq bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.USER_LOG.fields))
    return external_table(spark, table, output, out_schema, sep=",", header=True)


def run_items_subset(spark: SparkSession, items: DataFrame, table: str = "items_subset",
                     text: str = "Gyms") -> DataFrame:
    """Create the subset table if absent and overwrite it with the matching items."""
    ensure_table(spark, table, schemas.flat("item_id bigint, item_category string"))
    overwrite_table(spark, ops.items_matching(items, text), table)
    return spark.table(table)


def run_loyal_export(spark: SparkSession, log_csv: str, table: str, jdbc_url: str | None,
                     jdbc_table: str | None, properties: dict | None = None) -> DataFrame:
    """Application body: read the log CSV with its declared schema, store the
    loyal users' rows in ``table`` (database and table created if absent,
    contents replaced) and append them as text to a relational table."""
    log = read_csv(spark, log_csv, schemas.USER_LOG, header=True)
    ensure_table(spark, table, schemas.USER_LOG)
    overwrite_table(spark, ops.loyal_customer_log(log), table)
    rows = ops.as_text(spark.table(table))
    if jdbc_url:
        export_jdbc(rows, jdbc_url, jdbc_table, properties)
    return rows


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Seeded 1-in-n sample of the action log")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--n", type=int, default=50)
    parser.add_argument("--pick", type=int, default=0)
    parser.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    from kestrel.session import build_session
    run_sampling(build_session("purchase-log-sampling"), args.input, args.output,
                 args.n, args.pick, args.seed)


# --- Reference SQL (DuckDB) -------------------------------------------------

SAMPLED_USER_LOG_SQL = """
SELECT * FROM user_log
WHERE ('0x' || substr(md5('42:' || concat_ws(',',
        coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
        coalesce(CAST(cat_id AS VARCHAR), ''), coalesce(CAST(merchant_id AS VARCHAR), ''),
        coalesce(CAST(brand_id AS VARCHAR), ''), coalesce(month, ''), coalesce(day, ''),
        coalesce(CAST(action AS VARCHAR), ''), coalesce(CAST(age_range AS VARCHAR), ''),
        coalesce(CAST(gender AS VARCHAR), ''), coalesce(province, ''))), 1, 8))::BIGINT % 50 = 0
"""

DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS users FROM user_log"

UNREPEATED_RECORD_COUNT_SQL = """
SELECT count(*) AS records FROM (
  SELECT 1 FROM user_log GROUP BY user_id, item_id, cat_id, merchant_id, brand_id, month, day, action
  HAVING count(*) = 1)
"""

PURCHASE_RATE_SQL = """
SELECT buyers, users, CASE WHEN users > 0 THEN buyers / users END AS rate FROM (
  SELECT count(DISTINCT CASE WHEN action = 2 THEN user_id END) AS buyers,
         count(DISTINCT user_id) AS users FROM user_log)
"""

_RATE_BY_GENDER = """
SELECT segment, buyers, users, CASE WHEN users > 0 THEN buyers / users END AS rate FROM (
  SELECT 'all' AS segment, count(DISTINCT CASE WHEN action = 2 THEN user_id END) AS buyers,
         count(DISTINCT user_id) AS users FROM {src}
  UNION ALL
  SELECT 'female', count(DISTINCT CASE WHEN action = 2 AND gender = 0 THEN user_id END),
         count(DISTINCT CASE WHEN gender = 0 THEN user_id END) FROM {src}
  UNION ALL
  SELECT 'male', count(DISTINCT CASE WHEN action = 2 AND gender = 1 THEN user_id END),
         count(DISTINCT CASE WHEN gender = 1 THEN user_id END) FROM {src})
"""

PURCHASE_RATE_BY_GENDER_SQL = _RATE_BY_GENDER.replace("{src}", "user_log")

SAMPLED_PURCHASE_RATE_BY_GENDER_SQL = _RATE_BY_GENDER.replace("{src}", f"({SAMPLED_USER_LOG_SQL})")

PURCHASE_RATE_BY_AGE_RANGE_SQL = """
SELECT age_range, buyers, users, CASE WHEN users > 0 THEN buyers / users END AS rate FROM (
  SELECT age_range, count(DISTINCT CASE WHEN action = 2 THEN user_id END) AS buyers,
         count(DISTINCT user_id) AS users
  FROM user_log GROUP BY age_range)
"""

LOYAL_CUSTOMERS_SQL = """
SELECT user_id, count(*) AS purchases FROM user_log WHERE action = 2 GROUP BY user_id HAVING count(*) > 2
"""

BRAND_LOYAL_CUSTOMERS_SQL = """
SELECT user_id, brand_id, count(*) AS purchases FROM user_log WHERE action = 2
GROUP BY user_id, brand_id HAVING count(*) > 2
"""

LOYAL_CUSTOMER_LOG_SQL = f"""
SELECT * FROM user_log WHERE user_id IN (SELECT user_id FROM ({LOYAL_CUSTOMERS_SQL}))
"""

LOYAL_CUSTOMER_EXPORT_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id,
       CAST(cat_id AS VARCHAR) AS cat_id, CAST(merchant_id AS VARCHAR) AS merchant_id,
       CAST(brand_id AS VARCHAR) AS brand_id, month, day, CAST(action AS VARCHAR) AS action,
       CAST(age_range AS VARCHAR) AS age_range, CAST(gender AS VARCHAR) AS gender, province
FROM ({LOYAL_CUSTOMER_LOG_SQL})
"""

CATEGORIES_OF_ITEMS_SQL = """
SELECT category FROM item_categories
WHERE item_id IN (SELECT item_id FROM item_categories WHERE starts_with(category, 'Gyms'))
"""

ITEMS_MATCHING_CATEGORY_SQL = """
SELECT item_id, category AS item_category FROM item_categories
WHERE item_id IN (SELECT item_id FROM item_categories WHERE contains(category, 'Gyms'))
"""


if __name__ == "__main__":
    main()
