"""Clickstream jobs: prepare the raw clickstream, then report on the
activity of users who saved favourites."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kestrel import schemas
from kestrel.operators import behavior as ops
from kestrel.sources.sinks import export_jdbc, overwrite_table, write_delimited
from kestrel.sources.tables import external_table, read_csv, read_table

RAW_SCHEMA = schemas.RAW_BEHAVIOR
CLEAN_SCHEMA = schemas.BEHAVIOR


def prepared_behavior(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every clickstream row, cleaned, numbered and given a county."""
    raw = read_table(spark, data_dir, "user_behavior", ops.RAW_COLUMNS)
    return ops.clean_behavior(raw, read_table(spark, data_dir, "county_geo"), seed)


def favourite_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.activity_of_users_who(prepared_behavior(spark, data_dir))


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned clickstream without row numbers."""
    raw = read_table(spark, data_dir, "user_behavior", ops.RAW_COLUMNS)
    return ops.with_county(raw, read_table(spark, data_dir, "county_geo"))


def _located_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.activity_of_users_who(_located(spark, data_dir))


def views_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.views_by_county(_located(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, interested viewers and buyers of each item category."""
    return ops.category_conversion(read_table(spark, data_dir, "user_behavior",
                                              ["user_id", "item_category", "behavior_type"]))


def top_items_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "user_behavior", ["item_id", "behavior_type", "time"])
    return ops.top_items_on_day(raw.withColumn("visit_date", ops.visit_date(raw["time"])))


def behavior_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.behavior_histogram(_located_favourites(spark, data_dir))


def behavior_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.behavior_by_month(_located_favourites(spark, data_dir))


def top_purchase_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_categories(_located_favourites(spark, data_dir))


def purchases_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchases_by_county(_located_favourites(spark, data_dir))


def county_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.county_map_points(purchases_by_county(spark, data_dir),
                                 read_table(spark, data_dir, "county_geo"))


def export_rows(activity: DataFrame) -> DataFrame:
    """Activity rows as exported: numbers and codes as text, the date kept."""
    return activity.select(
        *[activity[c].cast("string").alias(c) for c in
          ["id", "uid", "item_id", "behavior_type", "item_category"]],
        "visit_date", activity["county"].cast("string").alias("county"))


def favourite_activity_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the export job stores and sends to the database."""
    return export_rows(favourite_user_activity(spark, data_dir))


def run_preparation(spark: SparkSession, raw_csv: str, county_csv: str, output: str,
                    table: str = "behavior", seed: int = 42) -> DataFrame:
    """Application body: read the raw clickstream CSV (header skipped) and the
    county list, write the cleaned rows as headerless TSV to ``output`` and
    register ``table`` over that folder."""
    raw = read_csv(spark, raw_csv, RAW_SCHEMA, header=True)
    counties = read_csv(spark, county_csv, schemas.COUNTY_GEO)
    cleaned = ops.clean_behavior(raw, counties, seed)
    write_delimited(cleaned, output, sep="\t", header=False)
    return external_table(spark, table, output, CLEAN_SCHEMA, sep="\t")


def run_views_by_county(spark: SparkSession, behavior_table: str, scan_table: str = "scan") -> DataFrame:
    """Overwrite ``scan_table`` with view counts per county of the prepared table."""
    result = ops.views_by_county(spark.table(behavior_table))
    overwrite_table(spark, result, scan_table)
    return spark.table(scan_table)


def run_favourite_export(spark: SparkSession, behavior_table: str, subset_table: str,
                         jdbc_url: str | None, jdbc_table: str | None,
                         properties: dict | None = None) -> DataFrame:
    """Store the favourite-saving users' activity as a managed table
    (replacing it) and append it to a relational table as text and a date
    (skipped when no connection is given)."""
    activity = ops.activity_of_users_who(spark.table(behavior_table))
    overwrite_table(spark, activity, subset_table)
    rows = export_rows(spark.table(subset_table))
    if jdbc_url:
        export_jdbc(rows, jdbc_url, jdbc_table, properties)
    return rows


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Prepare the raw clickstream")
    parser.add_argument("--input", required=True, help="raw clickstream CSV with header")
    parser.add_argument("--counties", required=True, help="county CSV with header")
    parser.add_argument("--output", required=True, help="folder for the cleaned TSV")
    parser.add_argument("--table", default="behavior")
    parser.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    from kestrel.session import build_session
    run_preparation(build_session("behavior-preparation"), args.input, args.counties,
                    args.output, args.table, args.seed)


# --- Reference SQL (DuckDB) -------------------------------------------------

PREPARED_BEHAVIOR_SQL = """
SELECT b.uid, b.item_id, b.behavior_type, b.item_category, b.visit_date, c.county
FROM (
  SELECT user_id AS uid, item_id, behavior_type, item_category,
         CASE WHEN regexp_full_match(substr(time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(time, 1, 10), '%Y-%m-%d') AS DATE) END AS visit_date,
         ('0x' || substr(md5('42:' || coalesce(user_id, '') || ',' || coalesce(item_id, '') || ','
            || coalesce(CAST(behavior_type AS VARCHAR), '') || ',' || coalesce(item_category, '')
            || ',' || coalesce(time, '')), 1, 8))::BIGINT % 20 AS idx
  FROM user_behavior) b
LEFT JOIN (SELECT county, row_number() OVER (ORDER BY county) - 1 AS idx
           FROM (SELECT county FROM county_geo ORDER BY county LIMIT 20)) c USING (idx)
"""

FAVOURITE_USER_ACTIVITY_SQL = f"""
SELECT * FROM ({PREPARED_BEHAVIOR_SQL})
WHERE uid IN (SELECT user_id FROM user_behavior WHERE behavior_type = 2)
"""

VIEWS_BY_COUNTY_SQL = f"""
SELECT county, count(*) AS scan FROM ({PREPARED_BEHAVIOR_SQL}) WHERE behavior_type = 1 GROUP BY county
"""

TOP_ITEMS_ON_DAY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, item_id) AS INTEGER) AS rank, item_id, purchases
FROM (SELECT item_id, count(*) AS purchases FROM ({PREPARED_BEHAVIOR_SQL})
      WHERE behavior_type = 4 AND day(visit_date) = 2 GROUP BY item_id)
ORDER BY purchases DESC, item_id LIMIT 3
"""

BEHAVIOR_HISTOGRAM_SQL = f"""
SELECT behavior_type, count(*) AS actions FROM ({FAVOURITE_USER_ACTIVITY_SQL}) GROUP BY behavior_type
"""

BEHAVIOR_BY_MONTH_SQL = f"""
SELECT strftime(visit_date, '%m') AS month, behavior_type, count(*) AS actions
FROM ({FAVOURITE_USER_ACTIVITY_SQL}) GROUP BY ALL
"""

TOP_PURCHASE_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, item_category) AS INTEGER) AS rank,
       item_category, purchases
FROM (SELECT item_category, count(*) AS purchases FROM ({FAVOURITE_USER_ACTIVITY_SQL})
      WHERE behavior_type = 4 GROUP BY item_category)
ORDER BY purchases DESC, item_category LIMIT 10
"""

PURCHASES_BY_COUNTY_SQL = f"""
SELECT county, count(*) AS purchases FROM ({FAVOURITE_USER_ACTIVITY_SQL})
WHERE behavior_type = 4 GROUP BY county
"""

COUNTY_MAP_POINTS_SQL = f"""
SELECT p.county, p.purchases, g.lon, g.lat, 15.0 - p.purchases / 20.0 AS degree
FROM ({PURCHASES_BY_COUNTY_SQL}) p LEFT JOIN county_geo g USING (county)
"""

FAVOURITE_ACTIVITY_EXPORT_SQL = f"""
SELECT uid, item_id, CAST(behavior_type AS VARCHAR) AS behavior_type, item_category, visit_date, county
FROM ({FAVOURITE_USER_ACTIVITY_SQL})
"""

CATEGORY_CONVERSION_SQL = """
SELECT item_category, count(*) AS viewers, count(*) FILTER (WHERE interested) AS interested,
       count(*) FILTER (WHERE bought) AS buyers, count(*) FILTER (WHERE bought) / count(*) AS rate
FROM (SELECT item_category, user_id, bool_or(behavior_type IN (2, 3)) AS interested, bool_or(behavior_type = 4) AS bought
      FROM user_behavior GROUP BY ALL HAVING bool_or(behavior_type = 1))
GROUP BY item_category
"""


if __name__ == "__main__":
    main()
