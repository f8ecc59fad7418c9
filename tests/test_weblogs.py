"""Access-log parsing and reports against reference SQL and hand-made lines."""

import pytest

from kestrel.functions.parsing import request_time
from kestrel.operators import weblogs as ops
from kestrel.plans import weblogs as plans
from tests.conftest import assert_same, duck

CASES = [
    (plans.parsed_access_lines, plans.PARSED_ACCESS_LINES_SQL),
    (plans.access_line_quarantine, plans.ACCESS_LINE_QUARANTINE_SQL),
    (plans.content_size_stats, plans.CONTENT_SIZE_STATS_SQL),
    (plans.response_code_counts, plans.RESPONSE_CODE_COUNTS_SQL),
    (plans.frequent_ips, plans.FREQUENT_IPS_SQL),
    (plans.least_busy_frequent_ips, plans.LEAST_BUSY_FREQUENT_IPS_SQL),
    (plans.top_endpoints, plans.TOP_ENDPOINTS_SQL),
    (plans.access_log_report, plans.ACCESS_LOG_REPORT_SQL),
    (plans.hourly_status_mix, plans.HOURLY_STATUS_MIX_SQL),
    (plans.visitor_sessions, plans.VISITOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir).execute(sql).fetchall())


# Made-up access-log lines for the test, malformed ones included on purpose.
LINES = [
    '10.0.0.1 - - [01/Jan/2024:00:00:05 +0000] "GET /a HTTP/1.1" 200 10',
    '10.0.0.1 - kim [01/Jan/2024:00:00:15 +0000] "GET /a HTTP/1.1" 200 11',
    '10.0.0.2 - - [01/Jan/2024:08:00:25 +0800] "POST /b HTTP/1.1" 404 2',
    '10.0.0.3 - - [01/Jan/2024:00:00:26 +0000] "GET /c HTTP/1.1" 304 -',
    '10.0.0.4 - - [01/Jan/2024:00:00:27 +0000] "GET /d HTTP/1.1" 200 5 "-" "agent"',
    '',
    '10.0.0.5 - - [01/Jan/2024:00:00:27 +0000] "GET /e HTTP/1.1" 200 5 ',
    '10.0.0.5 - -  [01/Jan/2024:00:00:27 +0000] "GET /e HTTP/1.1" 200 5',
    '10.0.0.5 - - [01/Jan/2024:00:00:27 +0000] "GET /e HTTP/1.1" 200 5\n',
]


def hand_lines(spark):
    rows = [("f", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def test_parse_hand_lines(spark):
    parsed = ops.parse_access_logs(hand_lines(spark))
    assert [r.line_no for r in parsed.orderBy("line_no").collect()] == [1, 2, 3]
    stats = ops.content_size_stats(parsed).collect()[0]
    assert (stats.avg_size, stats.min_size, stats.max_size, stats.lines) == (7, 2, 11, 3)
    bad = ops.quarantine_access_logs(hand_lines(spark))
    assert sorted(r.line_no for r in bad.collect()) == [4, 5, 6, 7, 8, 9]
    one = parsed.filter("line_no = 3").collect()[0]
    assert one.date_time == "01/Jan/2024:08:00:25 +0800" and one.method == "POST"


def test_strict_mode_fails(spark):
    with pytest.raises(Exception, match="malformed access-log line"):
        ops.parse_access_logs(hand_lines(spark), on_error="fail").collect()


def test_empty_input_gives_null_stats(spark):
    empty = ops.parse_access_logs(hand_lines(spark).limit(0))
    row = ops.content_size_stats(empty).collect()[0]
    assert (row.avg_size, row.min_size, row.max_size, row.lines) == (None, None, None, 0)
    report = ops.access_log_report(empty).collect()
    assert sorted((r.report, r.item, r.value) for r in report) == [
        ("content_size", "avg", None), ("content_size", "max", None), ("content_size", "min", None)]


def test_frequent_ip_threshold_and_order(spark):
    rows = []
    for ip, n in [("10.0.0.10", 10), ("10.0.0.11", 11), ("10.0.0.12", 12)]:
        rows += [(ip, "/x", 200, 1)] * n
    logs = spark.createDataFrame(rows, "ip_address string, endpoint string, response_code int, content_size bigint")
    got = [(r.rank, r.ip_address, r.requests) for r in ops.least_busy_frequent_ips(logs).collect()]
    assert got == [(1, "10.0.0.11", 11), (2, "10.0.0.12", 12)]


def test_report_app_reads_text_files(spark, tmp_path):
    src = tmp_path / "logs"
    src.mkdir()
    (src / "a.log").write_text("\n".join(LINES[:5]) + "\n")
    out = str(tmp_path / "out")
    report = plans.run_access_log_report(spark, [str(src)], out)
    got = {(r.report, r.item): r.value for r in report.collect()}
    assert got[("content_size", "avg")] == 7 and got[("response_code", "200")] == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_scan_prunes_columns(spark, sf001):
    plan = plans.top_endpoints(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_request_times(spark):
    """Made-up times: real ones become UTC, others null."""
    times = {"10/Oct/2000:13:55:36 -0730": "2000-10-10 21:25:36", "01/Jan/2024:00:10:00 +0100": "2023-12-31 23:10:00",
             "30/Feb/2024:00:00:00 +0000": None, "01/jan/2024:00:00:00 +0000": None, "01/Jan/2024:24:00:00 +0000": None,
             "01/Jan/2024:00:00:00 +1801": None, "01/Jan/2024:00:00:00 +0160": None}
    df = spark.createDataFrame(list(times.items()), "date_time string, want string")
    got = df.select("want", request_time(df.date_time).cast("string").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_reports_exchange_no_raw_lines(spark, sf0001):
    for report in (plans.response_code_counts, plans.top_endpoints, plans.frequent_ips, plans.content_size_stats):
        plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan
        assert not any("hashpartitioning" in line and "value#" in line for line in plan.splitlines())
