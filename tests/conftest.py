"""Shared fixtures: one local Spark session, the data folders, and a DuckDB
connection with the tables registered as views for reference SQL."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import date, datetime, timezone

import pytest

from kestrel.session import build_session

# Collected timestamps are rendered in the process zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["access_lines", "order_feed", "text_feed", "posts", "user_behavior",
          "user_log", "item_categories", "customer_info", "shopping_info",
          "user_profiles", "counters", "county_geo"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("kestrel-tests", master="local[8]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g",
                                  "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="kestrel-warehouse-")})
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=lambda kv: str(kv[0])))
    if isinstance(v, date):
        return v
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(spark_df, duck_rows, columns=None):
    """Compare a Spark result with reference rows, ignoring row order."""
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    got = normalise(spark_df.collect())
    want = normalise(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def assert_same_large(spark_df, con, sql, folder):
    """Compare a large Spark result with reference SQL inside DuckDB: write
    the result to Parquet and require both multiset differences to be empty."""
    spark_df.write.mode("overwrite").parquet(folder)
    con.execute(f"CREATE OR REPLACE VIEW spark_result AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    cols = ", ".join(f'"{c}"' for c in spark_df.columns)
    got = con.execute("SELECT count(*) FROM spark_result").fetchall()[0][0]
    want = con.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
    assert got == want, f"{got} rows != {want} expected"
    extra = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM spark_result EXCEPT ALL "
                        f"SELECT {cols} FROM ({sql}))").fetchall()[0][0]
    assert extra == 0, f"{extra} rows differ"
