"""Word-feed streams: tokens, message counts, and top terms per interval
and per sliding window.

Lines are deduplicated by ``(partition, offset)`` in the state store. Each
micro-batch is turned into partial token and line counts per 2-second pane,
written per batch and merged when read. No watermark is used, so every line
counts wherever it falls in the stream; sliding windows and rankings are
derived from the panes when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import text as ops
from kestrel.session import run_folder
from kestrel.sources.streams import stream_table
from kestrel.streaming.runner import ChangeLog, listing_tasks, path_exists, run_partials, run_to_end, start

PANE_SECONDS = 2


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per message position; with several topics the topic is part
    of the position."""
    keys = (["topic"] if "topic" in lines.columns else []) + ops.LINE_KEYS
    return lines.dropDuplicates(keys)


def tokens_from(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Stateless token stream: one row per token occurrence, appended per
    batch. Restarting from ``folder`` resumes at the stored positions."""
    tokens = ops.line_tokens(unique_lines(lines), keep=("partition", "offset"))
    log = ChangeLog(f"{folder}/changes")
    run_to_end(tokens, f"{folder}/checkpoint", log, "append")
    return log.read(spark, tokens.schema).drop("batch_id")


# Partial aggregates per micro-batch, merged across batches when read.
PARTS = {
    "tokens": lambda batch: ops.pane_token_counts(batch, PANE_SECONDS),
    "messages": lambda batch: ops.pane_line_counts(batch, PANE_SECONDS),
}


def run_parts(spark: SparkSession, lines: DataFrame, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """One pass over the deduplicated stream computing the named parts."""
    return run_partials(spark, unique_lines(lines), folder, {n: PARTS[n] for n in names})


def merged_tokens(partials: DataFrame) -> DataFrame:
    """Current ``(pane, token, occurrences)`` from per-batch partial counts."""
    return partials.groupBy("pane", "token").agg(F.sum("occurrences").alias("occurrences"))


def merged_lines(partials: DataFrame) -> DataFrame:
    return partials.groupBy("pane").agg(F.sum("messages").alias("messages"))


def pane_tokens_from(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    return merged_tokens(run_parts(spark, lines, folder, ["tokens"])["tokens"])


def pane_lines_from(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    return merged_lines(run_parts(spark, lines, folder, ["messages"])["messages"])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "text_feed")


def stream_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens_from(spark, _lines(spark, data_dir), run_folder(spark, "stream_tokens"))


def token_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the token stream, stop, and start it again from its checkpoint:
    the second run resumes at the stored positions and adds nothing."""
    folder = run_folder(spark, "token_stream_resume")
    tokens_from(spark, _lines(spark, data_dir), folder)
    return tokens_from(spark, _lines(spark, data_dir), folder)


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    panes = pane_lines_from(spark, _lines(spark, data_dir), run_folder(spark, "message_counts"))
    return ops.interval_counts(panes, PANE_SECONDS)


def _window_counts(spark: SparkSession, data_dir: str, job: str, length: int, slide: int) -> DataFrame:
    panes = pane_tokens_from(spark, _lines(spark, data_dir), run_folder(spark, job))
    if slide != PANE_SECONDS:
        panes = ops.coarser_panes(panes, slide)
    return ops.windows_from_panes(panes, length, slide)


def batch_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.windowed_top_terms(_window_counts(spark, data_dir, "batch_top_terms", 2, 2))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.windowed_top_terms(_window_counts(spark, data_dir, "trending_terms", 60, 2))


def trending_terms_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.windowed_top_terms(_window_counts(spark, data_dir, "trending_terms_10s", 10, 2))


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window_counts(spark, data_dir, "sliding_word_counts", 600, 4)


def trending_report_from(spark: SparkSession, lines: DataFrame, folder: str,
                         length: int = 60, slide: int = 2, k: int = 10) -> DataFrame:
    """The whole trending-topics job over one stream of lines (several
    topics may feed it); restarting from ``folder`` keeps the window state."""
    parts = run_parts(spark, lines, folder, ["tokens", "messages"])
    return ops.trending_report(merged_tokens(parts["tokens"]), merged_lines(parts["messages"]),
                               length, slide, k)


def trending_terms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_report_from(spark, _lines(spark, data_dir), run_folder(spark, "trending_terms_stream"))


class TrendingReports:
    """``foreachBatch`` sink that reports the trending terms after every batch.

    Counts per pane and token are stored by time, in ``<root>/panes/span=<s>``
    for each ``length`` seconds. A batch adds its own, then reads only the
    spans around the panes it touched and ranks the windows that hold one of
    these. So its work follows its own lines, not the history, and a late line
    corrects the windows it belongs to. A replayed batch replaces what it wrote.
    """

    def __init__(self, root: str, length: int = 60, slide: int = PANE_SECONDS, k: int = 10):
        self.root, self.length, self.slide, self.k = root.rstrip("/"), length, slide, k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, panes = batch.sparkSession, f"{self.root}/panes"
        span = F.floor(F.col("pane") / self.length).cast("bigint")
        counts = ops.pane_token_counts(batch, self.slide).persist()
        try:
            (counts.select("*", span.alias("span"), F.lit(batch_id).alias("batch_id")).repartition("span")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("span", "batch_id").parquet(panes))
            # One number for each minute that the batch has lines of.
            touched = {row[0] for row in counts.select(span).distinct().collect()}
            around = sorted({s + step for s in touched for step in (-1, 0, 1)})
            paths = [path for s in around if path_exists(spark, path := f"{panes}/span={s}")]
            if not paths:
                return
            with listing_tasks(spark):
                held = spark.read.schema(counts.schema).option("basePath", panes).parquet(*paths)
            starts = F.sequence(F.col("pane") - (self.length - self.slide), F.col("pane"), F.lit(self.slide).cast("bigint"))
            changed = counts.select(F.explode(starts).alias("start")).distinct().select(
                F.timestamp_seconds("start").alias("window_start"))
            windows = ops.windows_from_panes(merged_tokens(held), self.length, self.slide)
            top = ops.windowed_top_terms(windows.join(changed, "window_start", "left_semi"), self.k)
            top.write.mode("overwrite").parquet(f"{self.root}/reports/batch_id={batch_id}")
        finally:
            counts.unpersist()

    def latest(self, spark: SparkSession) -> DataFrame:
        """Every window's terms as last reported."""
        reports = spark.read.parquet(f"{self.root}/reports")
        last = reports.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
        return reports.join(last, ["window_start", "batch_id"], "left_semi").drop("batch_id")


def run_token_stream(spark: SparkSession, brokers: str, topics: list[str], root: str,
                     every: str = "2 seconds"):
    """Long-lived resumable token stream over every partition of the given
    Kafka topics: it starts from the earliest offsets when ``root`` holds no
    checkpoint, stores the read positions after each batch, and resumes from
    them after a stop. Each batch's tokens replace their own folder, so a
    batch replayed after a crash is written once."""
    from kestrel.sources.streams import stream_topics
    lines = stream_topics(spark, brokers, topics, starting_offsets="earliest")
    tokens = ops.line_tokens(unique_lines(lines), keep=("partition", "offset"))
    return start(tokens, f"{root}/checkpoint", ChangeLog(f"{root}/changes"), "append",
                 trigger={"processingTime": every})


def main(argv: list[str] | None = None) -> None:
    """Long-lived trending-topics job reading Kafka topics; each batch writes the
    top terms of the last minute."""
    import argparse

    from kestrel.session import build_session
    from kestrel.sources.streams import stream_topics
    parser = argparse.ArgumentParser(description="Trending terms over Kafka topics")
    parser.add_argument("--brokers", required=True)
    parser.add_argument("--topics", required=True, help="comma-separated topic names")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every", default="2 seconds")
    args = parser.parse_args(argv)
    spark = build_session("trending-terms")
    lines = stream_topics(spark, args.brokers, args.topics.split(","))
    sink = TrendingReports(f"{args.checkpoint}/trending")
    start(unique_lines(lines), f"{args.checkpoint}/checkpoint", sink, "append",
          trigger={"processingTime": args.every}).awaitTermination()


if __name__ == "__main__":
    main()
