"""Keyed-table jobs: customers joined to purchases with a discount upsert,
numbered counters, and user profile lookups."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import keyed as ops
from kestrel.session import run_folder
from kestrel.sources.sinks import read_keyed, upsert_keyed, write_keyed
from kestrel.sources.tables import read_table, table_path

PURCHASE_KEY = ["cust_id", "shopping_id"]


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_purchases(
        read_table(spark, data_dir, "customer_info", ["cust_id", "name"]),
        read_table(spark, data_dir, "shopping_info"))


def discount_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.discount_purchases(customer_purchases(spark, data_dir))


def counter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.counter_summary(read_table(spark, data_dir, "counters"))


def profile_lookup(spark: SparkSession, data_dir: str, first_name: str = "Talo") -> DataFrame:
    return ops.lookup(read_table(spark, data_dir, "user_profiles"), first_name=first_name)


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_profiles(read_table(spark, data_dir, "user_profiles"))


def run_customer_sync(spark: SparkSession, customers_path: str, shopping_path: str,
                      target: str, cust_id: str = "2", factor: float = 0.8) -> DataFrame:
    """Application body: read both keyed tables by column list, write the
    joined purchases (item left out) to the keyed ``target``, then upsert the
    customer's discounted prices into it. The whole job is rerunnable: it
    rebuilds the target from the sources, so a rerun never discounts twice."""
    customers = read_keyed(spark, customers_path, ["cust_id", "name"])
    shopping = read_keyed(spark, shopping_path,
                          ["cust_id", "shopping_date", "shopping_id", "item", "price"])
    joined = ops.customer_purchases(customers, shopping)
    # A customer's purchases share a bucket, spread over several files.
    layout = {"files_per_bucket": 4, "bucket_by": ["cust_id"]}
    write_keyed(joined.drop("item"), target, PURCHASE_KEY, **layout)
    discounted = ops.discount_purchases(read_keyed(spark, target), cust_id, factor)
    upsert_keyed(spark, target, discounted.select("cust_id", "shopping_id", "price"), PURCHASE_KEY, **layout)
    return read_keyed(spark, target)


def customer_shopping_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synced keyed table built in a fresh folder under the checkpoint root."""
    target = run_folder(spark, "customer_shopping_sync")
    return run_customer_sync(spark, table_path(data_dir, "customer_info"),
                             table_path(data_dir, "shopping_info"), target)


def run_append_counters(spark: SparkSession, counters_path: str, n: int = 2) -> DataFrame:
    """Upsert the next ``n`` numbered counters into the keyed counter table."""
    new_rows = ops.numbered_counters(read_keyed(spark, counters_path), n).checkpoint()
    upsert_keyed(spark, counters_path, new_rows, ["key"])
    return read_keyed(spark, counters_path)


def append_numbered_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the counters into a fresh keyed table and append two numbered counters."""
    target = run_folder(spark, "append_numbered_counters")
    write_keyed(read_table(spark, data_dir, "counters"), target, ["key"])
    return run_append_counters(spark, target)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Customer purchases with a discount upsert")
    parser.add_argument("--customers", required=True)
    parser.add_argument("--shopping", required=True)
    parser.add_argument("--target", required=True)
    parser.add_argument("--cust-id", default="2")
    parser.add_argument("--factor", type=float, default=0.8)
    args = parser.parse_args(argv)
    from kestrel.session import build_session
    run_customer_sync(build_session("customer-shopping-sync"), args.customers, args.shopping,
                      args.target, args.cust_id, args.factor)


# --- Reference SQL (DuckDB) -------------------------------------------------

CUSTOMER_PURCHASES_SQL = """
SELECT s.cust_id, c.name, s.shopping_date, s.shopping_id, s.item, s.price
FROM shopping_info s JOIN customer_info c ON s.cust_id = c.cust_id
"""

DISCOUNT_PURCHASES_SQL = f"""
SELECT cust_id, name, shopping_date, shopping_id, price * 0.8 AS price
FROM ({CUSTOMER_PURCHASES_SQL}) WHERE cust_id = '2'
"""

CUSTOMER_SHOPPING_SYNC_SQL = f"""
SELECT DISTINCT cust_id, name, shopping_date, shopping_id,
       CASE WHEN cust_id = '2' THEN price * 0.8 ELSE price END AS price
FROM ({CUSTOMER_PURCHASES_SQL})
"""

COUNTER_SUMMARY_SQL = "SELECT count(*) AS rows, CAST(sum(value) AS BIGINT) AS value_total FROM counters"

APPEND_NUMBERED_COUNTERS_SQL = """
WITH c AS (SELECT count(*) AS n FROM counters),
new AS (SELECT 'key' || CAST(n + i AS VARCHAR) AS key, CAST(n + i AS INTEGER) AS value
        FROM c, range(1, 3) t(i))
SELECT key, value FROM counters WHERE key NOT IN (SELECT key FROM new)
UNION ALL SELECT key, value FROM new
"""

PROFILE_LOOKUP_SQL = "SELECT * FROM user_profiles WHERE first_name = 'Talo'"

FLATTEN_PROFILES_SQL = """
SELECT first_name, coalesce(last_name, 'none') AS last_name,
       CASE WHEN address IS NULL OR NOT map_contains(address, 'home') THEN 'noAddress'
            ELSE concat_ws(' ', address['home'].street, address['home'].city, address['home'].zip)
       END AS address,
       coalesce(array_to_string(list_filter(email, lambda x: x IS NOT NULL), ';'), '') AS emails,
       coalesce(title, 'noTitle') AS title
FROM user_profiles
"""


if __name__ == "__main__":
    main()
