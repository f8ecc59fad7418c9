"""Access-log streams against reference SQL, and landing across a restart."""

import os

import pytest

from kestrel.plans import weblogs as plans
from kestrel.sources.streams import stream_parquet
from kestrel.streaming import weblogs as streams
from tests.conftest import assert_same, duck

CASES = [
    (streams.windowed_size_stats, plans.WINDOWED_SIZE_STATS_SQL),
    (streams.windowed_code_counts, plans.WINDOWED_CODE_COUNTS_SQL),
    (streams.windowed_frequent_ips, plans.WINDOWED_FREQUENT_IPS_SQL),
    (streams.windowed_top_endpoints, plans.WINDOWED_TOP_ENDPOINTS_SQL),
    (streams.access_log_window_report, plans.ACCESS_LOG_WINDOW_REPORT_SQL),
    (streams.land_access_logs, plans.LAND_ACCESS_LOGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir).execute(sql).fetchall())


def test_landing_restart_neither_loses_nor_repeats(spark, tmp_path, odd):
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    src = tmp_path / "src"
    lines.repartition(4).write.parquet(str(src / "all"))
    files = sorted(p for p in os.listdir(src / "all") if p.endswith(".parquet"))
    live = src / "live"
    live.mkdir()
    dest, ck = str(tmp_path / "landed"), str(tmp_path / "ck")
    for i, name in enumerate(files):
        os.link(src / "all" / name, live / name)
        if i in (0, 2, len(files) - 1):
            got = streams.land_lines_from(spark, stream_parquet(spark, str(live), lines.schema), dest, ck)
    assert_same(got, duck(odd).execute(plans.LAND_ACCESS_LOGS_SQL).fetchall())


def test_arriving_logs_are_reported(spark, tmp_path):
    """Made-up log lines in a landing folder, one of them malformed."""
    from kestrel.streaming.weblogs import report_arriving_logs
    line = '10.0.0.1 - - [10/Oct/2000:13:55:36 -0700] "GET /a HTTP/1.0" 200 {}'
    source = tmp_path / "logs"
    source.mkdir()
    (source / "a.log").write_text("\n".join([line.format(10), line.format(20), "bad"]) + "\n")
    report_arriving_logs(spark, str(source), str(tmp_path / "out")).awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out" / "report"))
    got = {(r.report, r.item): r.value for r in rows.collect()}
    assert got == {("content_size", "avg"): 15, ("content_size", "min"): 10, ("content_size", "max"): 20,
                   ("response_code", "200"): 2, ("top_endpoint", "/a"): 2}
    assert [r.value for r in spark.read.parquet(str(tmp_path / "out" / "parts" / "quarantine")).collect()] == ["bad"]
