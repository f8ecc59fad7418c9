"""Access-log streams: sliding-window size statistics, code counts, busy
addresses and top endpoints, and continuous landing of raw lines.

Lines are deduplicated by ``(source_file, line_no)`` in the state store.
Each micro-batch is parsed once and turned into partial aggregates per
10-second pane of ``received_at`` (line counts, size sums and extremes, and
counts per code, address and endpoint), plus the malformed lines; all are
written per batch and merged when read. No watermark is used, so every line
counts wherever it falls in the stream; each 30-second window (sliding by 10
seconds) is the sum of its three panes.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import weblogs as ops
from kestrel.operators.ranking import top_k_per_group
from kestrel.operators.text import pane_start
from kestrel.session import run_folder
from kestrel.sources.streams import stream_files, stream_table
from kestrel.streaming.runner import ChangeLog, PartialAggregates, run_partials, run_to_end, start

LENGTH, SLIDE = 30, 10


def unique_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(ops.LINE_KEYS)


def parsed_panes(lines: DataFrame) -> DataFrame:
    """Well-formed lines with the 10-second pane of their arrival."""
    parsed = ops.parse_access_logs(lines, keep=("source_file", "line_no", "received_at"))
    return parsed.withColumn("pane", pane_start("received_at", SLIDE))


def _count_by(key: str):
    return lambda batch: (parsed_panes(batch).groupBy("pane", key)
                          .agg(F.count(F.lit(1)).alias("requests")))


# Partial aggregates per micro-batch, merged across batches when read.
PARTS = {
    "sizes": lambda batch: parsed_panes(batch).groupBy("pane").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("content_size").cast("decimal(28,0)")).alias("total"),
        F.min("content_size").alias("min_size"), F.max("content_size").alias("max_size")),
    "codes": _count_by("response_code"),
    "ips": _count_by("ip_address"),
    "endpoints": _count_by("endpoint"),
    "quarantine": lambda batch: ops.quarantine_access_logs(batch),
}


def windows_of(panes: DataFrame, length: int = LENGTH, slide: int = SLIDE) -> DataFrame:
    """Each pane row repeated for every window ``[start, start + length)``
    holding it, as ``window_start`` / ``window_end``."""
    starts = F.sequence(F.col("pane") - (length - slide), F.col("pane"), F.lit(slide).cast("bigint"))
    return (panes.withColumn("_start", F.explode(starts))
            .withColumn("window_start", F.timestamp_seconds("_start"))
            .withColumn("window_end", F.timestamp_seconds(F.col("_start") + length))
            .drop("_start", "pane"))


def run_parts(spark: SparkSession, lines: DataFrame, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """One pass over the deduplicated stream computing the named parts."""
    return run_partials(spark, unique_lines(lines), folder, {n: PARTS[n] for n in names})


def size_stats(partials: DataFrame) -> DataFrame:
    panes = partials.groupBy("pane").agg(
        F.sum("lines").alias("lines"), F.sum("total").alias("total"),
        F.min("min_size").alias("min_size"), F.max("max_size").alias("max_size"))
    w = windows_of(panes).groupBy("window_start", "window_end").agg(
        F.sum("lines").alias("lines"), F.sum("total").alias("total"),
        F.min("min_size").alias("min_size"), F.max("max_size").alias("max_size"))
    return w.select("window_start", "window_end",
                    F.expr("total div lines").alias("avg_size"), "min_size", "max_size",
                    F.col("lines").cast("bigint").alias("lines"))


def keyed_counts(partials: DataFrame, key: str) -> DataFrame:
    panes = partials.groupBy("pane", key).agg(F.sum("requests").alias("requests"))
    return (windows_of(panes).groupBy("window_start", "window_end", key)
            .agg(F.sum("requests").cast("bigint").alias("requests")))


def frequent_ips(partials: DataFrame, more_than: int = 10) -> DataFrame:
    return keyed_counts(partials, "ip_address").filter(F.col("requests") > more_than)


def top_endpoints(partials: DataFrame, k: int = 10) -> DataFrame:
    counts = keyed_counts(partials, "endpoint")
    top = top_k_per_group(counts, ["window_start"], [F.col("requests").desc(), F.col("endpoint").asc()], k)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "endpoint", "requests")


def size_stats_from(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    return size_stats(run_parts(spark, lines, folder, ["sizes"])["sizes"])


def code_counts_from(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    return keyed_counts(run_parts(spark, lines, folder, ["codes"])["codes"], "response_code")


def frequent_ips_from(spark: SparkSession, lines: DataFrame, folder: str, more_than: int = 10) -> DataFrame:
    return frequent_ips(run_parts(spark, lines, folder, ["ips"])["ips"], more_than)


def top_endpoints_from(spark: SparkSession, lines: DataFrame, folder: str, k: int = 10) -> DataFrame:
    return top_endpoints(run_parts(spark, lines, folder, ["endpoints"])["endpoints"], k)


def window_report(parts: dict[str, DataFrame]) -> DataFrame:
    """All four windowed reports as ``(window_start, window_end, report, item, value)``."""
    stats = size_stats(parts["sizes"])
    sizes = stats.select("window_start", "window_end", F.explode(F.array(
        F.struct(F.lit("avg").alias("item"), F.col("avg_size").alias("value")),
        F.struct(F.lit("min").alias("item"), F.col("min_size").alias("value")),
        F.struct(F.lit("max").alias("item"), F.col("max_size").alias("value")))).alias("r")
    ).select("window_start", "window_end", F.lit("content_size").alias("report"), "r.item", "r.value")
    codes = keyed_counts(parts["codes"], "response_code").select(
        "window_start", "window_end", F.lit("response_code").alias("report"),
        F.col("response_code").cast("string").alias("item"), F.col("requests").alias("value"))
    ips = frequent_ips(parts["ips"]).select(
        "window_start", "window_end", F.lit("frequent_ip").alias("report"),
        F.col("ip_address").alias("item"), F.col("requests").alias("value"))
    top = top_endpoints(parts["endpoints"]).select(
        "window_start", "window_end", F.lit("top_endpoint").alias("report"),
        F.col("endpoint").alias("item"), F.col("requests").alias("value"))
    return sizes.unionByName(codes).unionByName(ips).unionByName(top)


def window_report_from(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """The whole windowed report from one pass over the stream; malformed
    lines go to the ``quarantine`` part."""
    return window_report(run_parts(spark, lines, folder, list(PARTS)))


def land_lines_from(spark: SparkSession, lines: DataFrame, dest: str, checkpoint: str) -> DataFrame:
    """Copy raw lines, unchanged and each position once, as text files into
    ``dest``. The file sink commits each batch in its log, so a restart from
    ``checkpoint`` neither loses nor repeats lines; readers of ``dest`` see
    only committed files."""
    run_to_end(unique_lines(lines).select("value"), checkpoint, fmt="text", path=dest)
    return spark.read.option("lineSep", "\n").text(dest)


# --- Queries over a data folder: the table is read as a stream -------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "access_lines")


def windowed_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_stats_from(spark, _lines(spark, data_dir), run_folder(spark, "windowed_size_stats"))


def windowed_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_counts_from(spark, _lines(spark, data_dir), run_folder(spark, "windowed_code_counts"))


def windowed_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_ips_from(spark, _lines(spark, data_dir), run_folder(spark, "windowed_frequent_ips"))


def windowed_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_endpoints_from(spark, _lines(spark, data_dir), run_folder(spark, "windowed_top_endpoints"))


def access_log_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_report_from(spark, _lines(spark, data_dir), run_folder(spark, "access_log_window_report"))


def land_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "land_access_logs")
    return land_lines_from(spark, _lines(spark, data_dir), f"{folder}/landed", f"{folder}/checkpoint")


def report_arriving_logs(spark: SparkSession, source: str, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream over log files landing in ``source``. Each micro-batch
    adds its partial counts under ``<root>/parts`` and writes the report of the
    last 30 seconds to ``<root>/report/batch_id=<n>``."""
    lines = stream_files(spark, source).select(F.col("_metadata.file_path").alias("source_file"),
                                               F.current_timestamp().alias("received_at"), "value")
    sink, reports = PartialAggregates(f"{root}/parts", PARTS), ChangeLog(f"{root}/report")

    def report(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("line_no", F.monotonically_increasing_id())
        sink(numbered, batch_id)
        pane = batch.agg(F.max(pane_start("received_at", SLIDE))).first()[0]
        if pane is None:
            return
        first = pane - (LENGTH - SLIDE)
        recent = {name: sink.read(batch.sparkSession, name, PARTS[name](numbered)).filter(F.col("pane") >= first)
                  for name in PARTS if name != "quarantine"}
        reports(window_report(recent).filter(F.col("window_start") == F.timestamp_seconds(F.lit(first))), batch_id)

    return start(lines, f"{root}/checkpoint", report, "append", trigger=trigger)


def main(argv: list[str] | None = None) -> None:
    """Long-lived windowed log report over log files landing in a folder."""
    from kestrel.session import build_session
    parser = argparse.ArgumentParser(description="Windowed access-log report")
    parser.add_argument("--source", required=True, help="folder where log files land")
    parser.add_argument("--checkpoint", required=True, help="checkpoint and output folder")
    parser.add_argument("--every", default="10 seconds")
    args = parser.parse_args(argv)
    report_arriving_logs(build_session("access-log-window-report"), args.source, args.checkpoint.rstrip("/"),
                         {"processingTime": args.every}).awaitTermination()


if __name__ == "__main__":
    main()
