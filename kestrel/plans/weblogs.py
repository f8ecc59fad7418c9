"""Access-log jobs: parse landed lines, quarantine bad ones, and report
sizes, status codes, busy clients and top endpoints."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import weblogs as ops
from kestrel.session import run_folder
from kestrel.sources.tables import read_lines, read_table


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines; copies of a line may repeat."""
    return read_table(spark, data_dir, "access_lines", ["source_file", "line_no", "value"])


def parsed_access_lines(spark: SparkSession, data_dir: str, strict: bool = False,
                        fields: tuple[str, ...] = tuple(ops.ACCESS_LOG_FIELDS)) -> DataFrame:
    """Typed request records of every well-formed landed line.

    Copies go after parsing, so that only positions and the wanted ``fields``
    are exchanged, never the raw lines.
    """
    parsed = ops.parse_access_logs(access_lines(spark, data_dir), on_error="fail" if strict else "drop")
    return parsed.select(*ops.LINE_KEYS, *fields).distinct()


def access_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed landed lines: source_file, line_no, value."""
    return ops.quarantine_access_logs(access_lines(spark, data_dir)).distinct()


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.content_size_stats(parsed_access_lines(spark, data_dir, fields=("content_size",)))


def response_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.response_code_counts(parsed_access_lines(spark, data_dir, fields=("response_code",)))


def frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.frequent_ips(parsed_access_lines(spark, data_dir, fields=("ip_address",)))


def least_busy_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.least_busy_frequent_ips(parsed_access_lines(spark, data_dir, fields=("ip_address",)))


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_endpoints(parsed_access_lines(spark, data_dir, fields=("endpoint",)))


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wanted = ("content_size", "response_code", "ip_address", "endpoint")
    return ops.access_log_report(parsed_access_lines(spark, data_dir, fields=wanted))


def hourly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per hour and status class."""
    wanted = ("date_time", "response_code", "content_size")
    return ops.hourly_status_mix(parsed_access_lines(spark, data_dir, fields=wanted))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per client address; malformed lines are stored as a quarantine table."""
    access_line_quarantine(spark, data_dir).write.parquet(run_folder(spark, "visitor_sessions_quarantine"))
    wanted = ("ip_address", "date_time", "endpoint", "content_size")
    return ops.visitor_sessions(parsed_access_lines(spark, data_dir, fields=wanted))


def run_access_log_report(spark: SparkSession, inputs: list[str], output: str,
                          strict: bool = False) -> DataFrame:
    """Application body: read landed log files as text lines, write the
    malformed ones to ``<output>/quarantine`` and the report table to
    ``<output>/report`` (both Parquet, replaced on rerun)."""
    lines = read_lines(spark, inputs)
    ops.quarantine_access_logs(lines, keep=["source_file"]).write.mode("overwrite") \
        .parquet(f"{output}/quarantine")
    parsed = ops.parse_access_logs(lines, on_error="fail" if strict else "drop",
                                   keep=["source_file"])
    ops.access_log_report(parsed).write.mode("overwrite").parquet(f"{output}/report")
    return spark.read.parquet(f"{output}/report")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Batch access-log report")
    parser.add_argument("--input", nargs="+", required=True, help="log files or globs")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--strict", action="store_true", help="fail on a malformed line")
    args = parser.parse_args(argv)
    from kestrel.session import build_session
    spark = build_session("access-log-report")
    run_access_log_report(spark, args.input, args.output, args.strict)


# --- Reference SQL (DuckDB) -------------------------------------------------

# The access-log line pattern, matched against the whole line.
_LINE_PATTERN = (r'(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
                 r'"(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]{1,18})')

_PARSED_ROWS = r"""
SELECT source_file, line_no, {extra}
       regexp_extract(value, '{p}', 1) AS ip_address,
       regexp_extract(value, '{p}', 2) AS client_identd,
       regexp_extract(value, '{p}', 3) AS user_id,
       regexp_extract(value, '{p}', 4) AS date_time,
       regexp_extract(value, '{p}', 5) AS method,
       regexp_extract(value, '{p}', 6) AS endpoint,
       regexp_extract(value, '{p}', 7) AS protocol,
       CAST(regexp_extract(value, '{p}', 8) AS INTEGER) AS response_code,
       CAST(regexp_extract(value, '{p}', 9) AS BIGINT) AS content_size
FROM (SELECT DISTINCT source_file, line_no, received_at, value FROM access_lines)
WHERE regexp_full_match(value, '{p}')
""".replace("{p}", _LINE_PATTERN)

PARSED_ACCESS_LINES_SQL = _PARSED_ROWS.replace("{extra}", "")

ACCESS_LINE_QUARANTINE_SQL = r"""
SELECT source_file, line_no, value FROM (SELECT DISTINCT source_file, line_no, value FROM access_lines)
WHERE NOT regexp_full_match(value, '{p}')
""".replace("{p}", _LINE_PATTERN)

CONTENT_SIZE_STATS_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN CAST(trunc(sum(content_size) / count(*)) AS BIGINT) END AS avg_size,
       min(content_size) AS min_size, max(content_size) AS max_size, count(*) AS lines
FROM ({PARSED_ACCESS_LINES_SQL})
"""

RESPONSE_CODE_COUNTS_SQL = f"""
SELECT response_code, count(*) AS requests FROM ({PARSED_ACCESS_LINES_SQL}) GROUP BY response_code
"""

FREQUENT_IPS_SQL = f"""
SELECT ip_address, count(*) AS requests FROM ({PARSED_ACCESS_LINES_SQL})
GROUP BY ip_address HAVING count(*) > 10
"""

LEAST_BUSY_FREQUENT_IPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests, ip_address) AS INTEGER) AS rank, ip_address, requests
FROM ({FREQUENT_IPS_SQL}) ORDER BY requests, ip_address LIMIT 100
"""

TOP_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, endpoint) AS INTEGER) AS rank, endpoint, requests
FROM (SELECT endpoint, count(*) AS requests FROM ({PARSED_ACCESS_LINES_SQL}) GROUP BY endpoint)
ORDER BY requests DESC, endpoint LIMIT 10
"""

ACCESS_LOG_REPORT_SQL = f"""
SELECT 'content_size' AS report, 'avg' AS item, avg_size AS value FROM ({CONTENT_SIZE_STATS_SQL})
UNION ALL SELECT 'content_size', 'min', min_size FROM ({CONTENT_SIZE_STATS_SQL})
UNION ALL SELECT 'content_size', 'max', max_size FROM ({CONTENT_SIZE_STATS_SQL})
UNION ALL SELECT 'response_code', CAST(response_code AS VARCHAR), requests FROM ({RESPONSE_CODE_COUNTS_SQL})
UNION ALL SELECT 'frequent_ip', ip_address, requests FROM ({LEAST_BUSY_FREQUENT_IPS_SQL})
UNION ALL SELECT 'top_endpoint', endpoint, requests FROM ({TOP_ENDPOINTS_SQL})
"""


# Sliding 30-second windows every 10 seconds: each line expanded to the
# three windows holding it.
_WINDOWED = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, * FROM (
  SELECT (epoch_us(received_at) // 1000000) // 10 * 10 - 10 * i AS s, p.*
  FROM ({_PARSED_ROWS.replace("{extra}", "received_at,")}) p, range(0, 3) r(i))
"""

WINDOWED_SIZE_STATS_SQL = f"""
SELECT window_start, window_end, CAST(trunc(sum(content_size) / count(*)) AS BIGINT) AS avg_size,
       min(content_size) AS min_size, max(content_size) AS max_size, count(*) AS lines
FROM ({_WINDOWED}) GROUP BY window_start, window_end
"""

WINDOWED_CODE_COUNTS_SQL = f"""
SELECT window_start, window_end, response_code, count(*) AS requests
FROM ({_WINDOWED}) GROUP BY window_start, window_end, response_code
"""

WINDOWED_FREQUENT_IPS_SQL = f"""
SELECT window_start, window_end, ip_address, count(*) AS requests
FROM ({_WINDOWED}) GROUP BY window_start, window_end, ip_address HAVING count(*) > 10
"""

WINDOWED_TOP_ENDPOINTS_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, endpoint, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, endpoint) AS rank FROM (
    SELECT window_start, window_end, endpoint, count(*) AS requests
    FROM ({_WINDOWED}) GROUP BY window_start, window_end, endpoint))
WHERE rank <= 10
"""

ACCESS_LOG_WINDOW_REPORT_SQL = f"""
SELECT window_start, window_end, 'content_size' AS report, 'avg' AS item, avg_size AS value
FROM ({WINDOWED_SIZE_STATS_SQL})
UNION ALL SELECT window_start, window_end, 'content_size', 'min', min_size FROM ({WINDOWED_SIZE_STATS_SQL})
UNION ALL SELECT window_start, window_end, 'content_size', 'max', max_size FROM ({WINDOWED_SIZE_STATS_SQL})
UNION ALL SELECT window_start, window_end, 'response_code', CAST(response_code AS VARCHAR), requests
FROM ({WINDOWED_CODE_COUNTS_SQL})
UNION ALL SELECT window_start, window_end, 'frequent_ip', ip_address, requests FROM ({WINDOWED_FREQUENT_IPS_SQL})
UNION ALL SELECT window_start, window_end, 'top_endpoint', endpoint, requests FROM ({WINDOWED_TOP_ENDPOINTS_SQL})
"""

_PERIODS = f"""
SELECT level, date_trunc(level, received_at) AS period_start, p.*
FROM ({_PARSED_ROWS.replace("{extra}", "received_at,")}) p, (VALUES ('hour'), ('day'), ('month')) l(level)
"""

ACCESS_LOG_ROLLUPS_SQL = f"""
WITH lines AS ({_PERIODS}),
sizes AS (SELECT level, period_start, CAST(trunc(sum(content_size) / count(*)) AS BIGINT) AS avg,
                 min(content_size) AS min, max(content_size) AS max FROM lines GROUP BY ALL),
ranked AS (SELECT level, period_start, endpoint, count(*) AS requests,
                  row_number() OVER (PARTITION BY level, period_start ORDER BY count(*) DESC, endpoint) AS rank
           FROM lines GROUP BY level, period_start, endpoint)
SELECT level, period_start, 'content_size' AS report, item, value
FROM sizes UNPIVOT (value FOR item IN (avg, min, max))
UNION ALL SELECT level, period_start, 'response_code', CAST(response_code AS VARCHAR), count(*) FROM lines
GROUP BY level, period_start, response_code
UNION ALL SELECT level, period_start, 'frequent_ip', ip_address, count(*) FROM lines
GROUP BY level, period_start, ip_address HAVING count(*) > 10
UNION ALL SELECT level, period_start, 'top_endpoint', endpoint, requests FROM ranked WHERE rank <= 10
"""

LAND_ACCESS_LOGS_SQL = "SELECT value FROM (SELECT DISTINCT source_file, line_no, value FROM access_lines)"

_TIMED_ROWS = f"""
SELECT *, CASE WHEN regexp_full_match(date_time, '../(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/....:([01].|2[0-3]):[0-5].:[0-5]. .((0.|1[0-7])[0-5].|1800)')
    THEN to_timestamp(epoch(try_strptime(date_time[:20], '%d/%b/%Y:%H:%M:%S'))
         - (date_time[22] || '1')::INT * (date_time[23:24]::INT * 3600 + date_time[25:26]::INT * 60)) END AS time
FROM ({PARSED_ACCESS_LINES_SQL})
"""

HOURLY_STATUS_MIX_SQL = f"""
SELECT to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour, (response_code // 100) || 'xx' AS status_class,
       count(*) AS requests, CAST(sum(content_size) AS DECIMAL(38,0)) AS bytes
FROM ({_TIMED_ROWS}) GROUP BY ALL
"""

VISITOR_SESSIONS_SQL = f"""
SELECT ip_address, min(time) AS visit_start, max(time) AS visit_end, count(*) AS requests,
       CAST(sum(content_size) AS DECIMAL(38,0)) AS bytes,
       first(endpoint ORDER BY time, source_file, line_no) AS entry_endpoint,
       last(endpoint ORDER BY time, source_file, line_no) AS exit_endpoint
FROM (SELECT *, count(*) FILTER (WHERE pause > 1800 OR pause IS NULL)
                OVER (PARTITION BY ip_address ORDER BY time, source_file, line_no ROWS UNBOUNDED PRECEDING) AS visit
      FROM (SELECT *, epoch(time) - lag(epoch(time)) OVER (PARTITION BY ip_address ORDER BY time, source_file, line_no) AS pause
            FROM ({_TIMED_ROWS}) WHERE time IS NOT NULL))
GROUP BY ip_address, visit
"""


if __name__ == "__main__":
    main()
