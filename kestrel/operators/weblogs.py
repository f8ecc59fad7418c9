"""Web access-log parsing and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.parsing import ACCESS_LOG_FIELDS, access_log_columns, access_log_ok, request_time
from kestrel.operators.ranking import top_k, top_k_per_group
from kestrel.operators.text import pane_start

LINE_KEYS = ["source_file", "line_no"]

# Summaries of one period (its start in epoch seconds): per item of a report, its
# lines and the sum and extremes of their content sizes.
SUMMARY = "period long, report string, item string, lines long, total decimal(38,0), low long, high long"
HOUR = 3600


def parse_access_logs(lines: DataFrame, on_error: str = "drop",
                      keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Common Log Format lines (column ``value``) to typed request records.

    The whole line must match, with single spaces. ``on_error``: ``"drop"``
    leaves malformed lines out (see :func:`quarantine_access_logs`);
    ``"fail"`` stops the job at the first malformed line.
    Columns ``keep`` are carried through in front of the nine fields.
    """
    ok = access_log_ok(F.col("value"))
    if on_error == "fail":
        checked = lines.filter(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed access-log line: "),
                                   F.coalesce(F.col("value"), F.lit("<null>"))))))
    elif on_error == "drop":
        checked = lines.filter(ok)
    else:
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return checked.select(*keep, *access_log_columns(F.col("value")))


def quarantine_access_logs(lines: DataFrame,
                           keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """The malformed lines, with their position and raw value."""
    return lines.filter(~access_log_ok(F.col("value"))).select(*keep, "value")


def distinct_lines(lines: DataFrame, keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """One row per line position; re-delivered copies collapse."""
    return lines.dropDuplicates(list(keys))


def content_size_stats(logs: DataFrame) -> DataFrame:
    """Truncated mean, min and max content size, and the line count.

    One row; with no input rows the count is 0 and the rest null.
    """
    n = F.count(F.lit(1))
    return logs.agg(
        F.when(n > 0, F.expr("sum(CAST(content_size AS decimal(28,0))) div count(1)")).alias("avg_size"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
        n.alias("lines"))


def response_code_counts(logs: DataFrame) -> DataFrame:
    """Requests per response code."""
    return logs.groupBy("response_code").agg(F.count(F.lit(1)).alias("requests"))


def frequent_ips(logs: DataFrame, more_than: int = 10) -> DataFrame:
    """Addresses with strictly more than ``more_than`` requests."""
    return (logs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("requests"))
            .filter(F.col("requests") > more_than))


def least_busy_frequent_ips(logs: DataFrame, more_than: int = 10, k: int = 100) -> DataFrame:
    """The ``k`` least busy of the frequent addresses, rank 1 the least busy."""
    ranked = top_k(frequent_ips(logs, more_than),
                   [F.col("requests").asc(), F.col("ip_address").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "ip_address", "requests")


def top_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints, ties by ascending endpoint."""
    counts = logs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k(counts, [F.col("requests").desc(), F.col("endpoint").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "endpoint", "requests")


def hourly_status_mix(logs: DataFrame) -> DataFrame:
    """Requests and bytes per UTC hour of the request and class of status code;
    the hour is null where date_time is no real time."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(request_time(F.col("date_time"))) / 3600) * 3600)
    status = F.concat(F.floor(F.col("response_code") / 100).cast("string"), F.lit("xx"))
    return (logs.groupBy(hour.alias("hour"), status.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.col("content_size").cast("decimal(28,0)")).alias("bytes")))


def visitor_sessions(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits per address: requests with no pause of more than ``gap_seconds``.

    Requests of one address within the same span of ``gap_seconds`` always
    belong to one visit, so they are combined before the shuffle, and even the
    busiest address sends one row per span and task into the ordering step.
    Lines whose date_time is no real time are left out.
    """
    place = F.struct("time", *LINE_KEYS, "endpoint")
    spans = (logs.withColumn("time", request_time(F.col("date_time"))).filter("time IS NOT NULL")
             .groupBy("ip_address", F.floor(F.unix_seconds("time") / gap_seconds).alias("span"))
             .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("requests"),
                  F.sum(F.col("content_size").cast("decimal(28,0)")).alias("bytes")))
    in_order = Window.partitionBy("ip_address").orderBy("span")
    pause = F.unix_seconds("first.time") - F.unix_seconds(F.lag("last.time").over(in_order))
    visits = (spans.withColumn("starts", F.coalesce(pause > gap_seconds, F.lit(True)).cast("int"))
              .withColumn("visit", F.sum("starts").over(in_order))
              .groupBy("ip_address", "visit")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
                   F.sum("bytes").cast("decimal(38,0)").alias("bytes")))
    return visits.select("ip_address", F.col("first.time").alias("visit_start"), F.col("last.time").alias("visit_end"),
                         "requests", "bytes", F.col("first.endpoint").alias("entry_endpoint"),
                         F.col("last.endpoint").alias("exit_endpoint"))


def access_log_report(logs: DataFrame, more_than: int = 10, ips: int = 100,
                      endpoints: int = 10) -> DataFrame:
    """All four log reports as ``(report, item, value)`` rows."""
    stats = content_size_stats(logs)
    size_rows = stats.select(F.explode(F.array(
        F.struct(F.lit("avg").alias("item"), F.col("avg_size").alias("value")),
        F.struct(F.lit("min").alias("item"), F.col("min_size").alias("value")),
        F.struct(F.lit("max").alias("item"), F.col("max_size").alias("value")))).alias("r")
    ).select(F.lit("content_size").alias("report"), "r.item", "r.value")
    codes = response_code_counts(logs).select(
        F.lit("response_code").alias("report"),
        F.col("response_code").cast("string").alias("item"),
        F.col("requests").alias("value"))
    busy = least_busy_frequent_ips(logs, more_than, ips).select(
        F.lit("frequent_ip").alias("report"), F.col("ip_address").alias("item"),
        F.col("requests").alias("value"))
    top = top_endpoints(logs, endpoints).select(
        F.lit("top_endpoint").alias("report"), F.col("endpoint").alias("item"),
        F.col("requests").alias("value"))
    return size_rows.unionByName(codes).unionByName(busy).unionByName(top)


def start_of(level: str, second: int) -> int:
    """Start of the UTC hour, day or calendar month holding an epoch second."""
    time = datetime.fromtimestamp(second, timezone.utc).replace(minute=0, second=0)
    if level != "hour":
        time = time.replace(hour=0)
    return int((time.replace(day=1) if level == "month" else time).timestamp())


def parts_of(level: str, start: int) -> list[int]:
    """Starts of the hours of a day, or of the days of a month."""
    step = HOUR if level == "day" else 24 * HOUR
    end = start_of(level, start + int(timedelta(days=1 if level == "day" else 31).total_seconds()))
    return list(range(start, end, step))


def hourly_summaries(logs: DataFrame) -> DataFrame:
    """Parsed lines with ``received_at`` as summaries per UTC hour (``SUMMARY``).
    Lines without a time of arrival belong to no hour and are left out."""
    def item(report: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(report).alias("report"), value.cast("string").alias("item"))

    items = F.explode(F.array(item("content_size", F.lit(None)), item("response_code", F.col("response_code")),
                              item("frequent_ip", F.col("ip_address")), item("top_endpoint", F.col("endpoint"))))
    rows = logs.filter("received_at IS NOT NULL").select(
        pane_start("received_at", HOUR).alias("period"), items.alias("i"), "content_size")
    return _summary_types(rows.groupBy("period", "i.report", "i.item").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("content_size").cast("decimal(28,0)")).alias("total"),
        F.min("content_size").alias("low"), F.max("content_size").alias("high")))


def merged_summaries(parts: DataFrame, level: str) -> DataFrame:
    """Summaries of shorter or equal periods added up per hour, day or month."""
    days = F.floor(F.col("period") / (24 * HOUR)).cast("int")
    starts = {"hour": F.col("period"), "day": days.cast("bigint") * 24 * HOUR,
              "month": F.unix_date(F.trunc(F.date_from_unix_date(days), "month")).cast("bigint") * 24 * HOUR}
    return _summary_types(parts.withColumn("period", starts[level]).groupBy("period", "report", "item").agg(
        F.sum("lines").alias("lines"), F.sum("total").alias("total"),
        F.min("low").alias("low"), F.max("high").alias("high")))


def _summary_types(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn("total", F.col("total").cast("decimal(38,0)"))


def summary_report(summaries: DataFrame, more_than: int = 10, k: int = 10) -> DataFrame:
    """Size statistics, code counts, busy addresses and top endpoints of each
    period, as ``(period_start, report, item, value)``."""
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.timestamp_seconds("period").alias("period_start"), "report", "item",
                         F.col("lines").alias("value"))

    def of(report: str) -> DataFrame:
        return summaries.filter(F.col("report") == report)

    sizes = of("content_size").select("period", "report", F.inline(F.array(*[
        F.struct(F.lit(name).alias("item"), value.alias("lines")) for name, value in (
            ("avg", F.expr("total div lines")), ("min", F.col("low")), ("max", F.col("high")))])))
    top = top_k_per_group(of("top_endpoint"), ["period"], [F.col("lines").desc(), F.col("item").asc()], k)
    return (rows(sizes).unionByName(rows(of("response_code")))
            .unionByName(rows(of("frequent_ip").filter(F.col("lines") > more_than))).unionByName(rows(top)))


__all__ = ["ACCESS_LOG_FIELDS", "parse_access_logs", "quarantine_access_logs",
           "distinct_lines", "content_size_stats", "response_code_counts",
           "frequent_ips", "least_busy_frequent_ips", "top_endpoints",
           "access_log_report", "hourly_summaries", "merged_summaries", "summary_report"]
