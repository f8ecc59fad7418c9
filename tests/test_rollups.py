"""Hourly, daily and monthly log reports: against reference SQL, over restarts,
with late lines and a replayed batch."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from kestrel.operators import weblogs as ops
from kestrel.plans import weblogs as plans
from kestrel.sources.streams import stream_parquet
from kestrel.streaming import rollups
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(rollups.access_log_rollups(spark, data_dir),
                duck(data_dir).execute(plans.ACCESS_LOG_ROLLUPS_SQL).fetchall(),
                ["level", "period_start", "report", "item", "value"])


def made_up_lines(spark, times):
    """Invented log lines: one address and endpoint, arriving at the given times."""
    text = '10.0.0.1 - - [10/Oct/2000:13:55:36 -0700] "GET /a HTTP/1.0" 200 {}'
    return spark.createDataFrame([("a.log", i, datetime.fromisoformat(t).replace(tzinfo=timezone.utc), text.format(i))
                                  for i, t in enumerate(times)],
                                 "source_file string, line_no long, received_at timestamp, value string")


def test_restarts_late_lines_and_replay(spark, tmp_path):
    # Six lines in each of two hours, some late ones, and others in two more months.
    times = (["2024-02-29T10:05:00"] * 6 + ["2024-02-29T11:59:59"] * 6 + ["2024-03-01T00:00:00"] * 2
             + ["2024-02-29T10:30:00", "2023-12-31T23:59:59"])
    lines = made_up_lines(spark, times)
    source, root = tmp_path / "source", str(tmp_path / "out")
    for upto in (5, 9, 14, 16):  # each run resumes from the one before
        lines.filter((F.col("line_no") < upto) & (F.col("line_no") >= {5: 0, 9: 5, 14: 9, 16: 14}[upto])).coalesce(1) \
            .write.mode("append").parquet(str(source))
        got = rollups.rollups_from(spark, stream_parquet(spark, str(source), lines.schema), root)
    lines.write.parquet(str(tmp_path / "access_lines.parquet" / "all"))
    con = duck(str(tmp_path / "none"))
    con.execute(f"CREATE VIEW access_lines AS SELECT * FROM '{tmp_path}/access_lines.parquet/all/*.parquet'")
    want = con.execute(plans.ACCESS_LOG_ROLLUPS_SQL).fetchall()
    assert_same(got, want)
    busy = {(r.level, r.value) for r in got.filter("report = 'frequent_ip'").collect()}
    assert busy == {("day", 13), ("month", 13)}
    # A batch that runs again, as after a crash, changes nothing.
    sink = rollups.RollUps(f"{root}/summaries")
    sink(lines.filter("line_no >= 14"), 3)
    assert_same(sink.report(spark), want)


def test_replaced_versions_go(spark, tmp_path):
    sink = rollups.RollUps(str(tmp_path))
    for batch in range(4):
        sink(made_up_lines(spark, ["2024-02-29T10:05:00"]), batch)
    hour = tmp_path / "hour" / f"period={int(datetime(2024, 2, 29, 10, tzinfo=timezone.utc).timestamp())}"
    assert sorted(os.listdir(hour)) == ["version=2", "version=3"]
    codes = sink.report(spark).filter("report = 'response_code'").collect()
    assert {(r.level, r.value) for r in codes} == {("hour", 4), ("day", 4), ("month", 4)}


def test_no_lines(spark, tmp_path):
    sink = rollups.RollUps(str(tmp_path))
    sink(made_up_lines(spark, ["2024-02-29T10:05:00"]).limit(0), 0)
    assert sink.report(spark).count() == 0


def test_parts_of_periods():
    def at(*day):
        return int(datetime(*day, tzinfo=timezone.utc).timestamp())
    assert len(ops.parts_of("month", at(2024, 2, 1))) == 29 and len(ops.parts_of("month", at(2023, 12, 1))) == 31
    assert len(ops.parts_of("day", at(2024, 2, 29))) == 24
    assert ops.start_of("month", at(2024, 3, 1) - 1) == at(2024, 2, 1)
