"""Keyed tables: customers and purchases, counters, user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_purchases(customers: DataFrame, shopping: DataFrame) -> DataFrame:
    """Purchases joined to their customer, one copy of ``cust_id``.

    An equi-join on the key; adaptive execution splits a customer holding a
    large share of the purchases across several tasks.
    """
    joined = shopping.join(customers.select("cust_id", "name"), "cust_id", "inner")
    return joined.select("cust_id", "name", "shopping_date", "shopping_id", "item", "price")


def discount_purchases(joined: DataFrame, cust_id: str = "2", factor: float = 0.8) -> DataFrame:
    """One customer's purchases with ``price * factor`` as price, item dropped."""
    return (joined.filter(F.col("cust_id") == F.lit(cust_id))
            .select("cust_id", "name", "shopping_date", "shopping_id",
                    (F.col("price") * F.lit(factor)).alias("price")))


def counter_summary(counters: DataFrame) -> DataFrame:
    """Row count and the bigint total of the non-null values."""
    return counters.agg(F.count(F.lit(1)).alias("rows"),
                        F.sum(F.col("value").cast("bigint")).alias("value_total"))


def numbered_counters(counters: DataFrame, n: int = 2) -> DataFrame:
    """With c rows, the rows ``('key' + i, i)`` for i in c+1..c+n.

    The count stays a one-row aggregate joined into the plan, never a value
    pulled to the driver.
    """
    count = counters.agg(F.count(F.lit(1)).alias("c"))
    i = F.explode(F.sequence(F.col("c") + 1, F.col("c") + n)).alias("i")
    return count.select(i).select(F.concat(F.lit("key"), F.col("i").cast("string")).alias("key"),
                                  F.col("i").cast("int").alias("value"))


def lookup(table: DataFrame, **key) -> DataFrame:
    """Rows whose columns equal the given values exactly; the predicate
    reaches the scan, so only matching row groups are read."""
    cond = None
    for column, value in key.items():
        c = F.col(column) == F.lit(value)
        cond = c if cond is None else cond & c
    return table.filter(cond)


def flatten_profiles(users: DataFrame, address_key: str = "home") -> DataFrame:
    """Profiles as flat text with defaults: 'none' for a missing last name,
    'noAddress' without an address under ``address_key``, '' for no e-mails,
    'noTitle' for a missing title."""
    entry = F.try_element_at(F.col("address"), F.lit(address_key))
    has_entry = F.col("address").isNotNull() & F.map_contains_key(F.col("address"), F.lit(address_key))
    address = F.when(has_entry, F.concat_ws(" ", entry["street"], entry["city"], entry["zip"]))
    return users.select(
        "first_name",
        F.coalesce(F.col("last_name"), F.lit("none")).alias("last_name"),
        F.coalesce(address, F.lit("noAddress")).alias("address"),
        F.coalesce(F.array_join(F.col("email"), ";"), F.lit("")).alias("emails"),
        F.coalesce(F.col("title"), F.lit("noTitle")).alias("title"))
