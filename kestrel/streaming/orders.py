"""Order-feed streams: buy-flag and side counts per arrival interval,
running client totals and the running top clients.

Every query deduplicates messages by ``(partition, offset)`` in the state
store (a re-delivered copy adds nothing, however late). Each micro-batch is
parsed once and turned into partial aggregates per arrival interval (counts
per flag and side, exact traded value per client) plus the rejected
messages, written per batch and merged when read. No watermark is used, so
every order counts wherever it falls in the stream; running totals and
rankings are derived from the per-interval values at read time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import orders as ops
from kestrel.operators.ranking import top_k
from kestrel.session import run_folder
from kestrel.sources.sinks import read_keyed, upsert_keyed, write_keyed
from kestrel.sources.streams import stream_table
from kestrel.streaming.runner import ChangeLog, PartialAggregates, path_exists, run_partials, run_to_end, start


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message position (the topic too, when several feed the stream)."""
    keys = (["topic"] if "topic" in messages.columns else []) + ops.MESSAGE_KEYS
    return messages.dropDuplicates(keys)


def _window_counts(every: str, key, name: str):
    """Orders per arrival interval and ``key()`` (a column built when used)."""
    return lambda batch: (ops.parse_orders(batch).groupBy(F.window("arrived", every).alias("w"), key().alias(name))
                          .agg(F.count(F.lit(1)).alias("orders")))


# Partial aggregates per micro-batch, merged across batches when read.
PARTS = {
    "flags": _window_counts("2 seconds", lambda: F.col("buy"), "buy"),
    "sides": _window_counts("6 seconds", ops.side_label, "name"),
    "values": lambda batch: ops.interval_client_values(ops.parse_orders(batch)),
    "rejected": lambda batch: ops.rejected_orders(batch),
    "bars": lambda batch: ops.price_bars(ops.parse_orders(batch)),
}


def run_parts(spark: SparkSession, messages: DataFrame, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """One pass over the deduplicated stream computing the named parts."""
    return run_partials(spark, unique_messages(messages), folder, {n: PARTS[n] for n in names})


def merged_counts(partials: DataFrame, key: str) -> DataFrame:
    counts = partials.groupBy("w", key).agg(F.sum("orders").cast("bigint").alias("orders"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         key, "orders")


def merged_values(partials: DataFrame) -> DataFrame:
    """Exact traded value per (interval end, client)."""
    return partials.groupBy("interval_end", "client_id").agg(*ops.summed_value())


def buy_flag_counts_from(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    return merged_counts(run_parts(spark, messages, folder, ["flags"])["flags"], "buy")


def side_counts_from(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    return merged_counts(run_parts(spark, messages, folder, ["sides"])["sides"], "name")


def interval_values_from(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    return merged_values(run_parts(spark, messages, folder, ["values"])["values"])


class RunningTotals:
    """``foreachBatch`` sink keeping the total of every client in a keyed table.

    It takes whole totals, of those clients that a batch changed, so a replayed
    batch writes the same again, and the work of a batch follows its clients,
    not the history. After each batch the ``k`` largest totals are written to
    ``<root>/leaders``.
    """

    def __init__(self, root: str, k: int = 5):
        self.table, self.leaders, self.k = f"{root.rstrip('/')}/totals", ChangeLog(f"{root.rstrip('/')}/leaders"), k

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()
        try:
            if path_exists(spark, f"{self.table}/_SUCCESS"):
                upsert_keyed(spark, self.table, changed, ["client_id"])
            else:
                write_keyed(changed, self.table, ["client_id"])
        finally:
            changed.unpersist()
        self.leaders(top_k(read_keyed(spark, self.table), [F.desc("total"), F.asc("client_id")], self.k), batch_id)


def running_totals(messages: DataFrame) -> DataFrame:
    """The total of every client as a stream that keeps it between batches; run
    it in update mode."""
    return ops.client_totals(ops.parse_orders(unique_messages(messages)))


def client_totals_from(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    sink = RunningTotals(folder)
    run_to_end(running_totals(messages), f"{folder}/checkpoint", sink, "update")
    return read_keyed(spark, sink.table)


def order_metrics(parts: dict[str, DataFrame], k: int = 5) -> DataFrame:
    sides = merged_counts(parts["sides"], "name")
    top = ops.running_top_clients_from_values(merged_values(parts["values"]), k)
    return ops.order_metrics(sides, ops.ranked_list(top)).select("window_end", "name", "values", "message")


def order_metrics_from(spark: SparkSession, messages: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """BUY / SELL counts and the running top-k list per 6-second interval,
    as metric messages, from one pass over the stream. Malformed messages
    go to the ``rejected`` part."""
    return order_metrics(run_parts(spark, messages, folder, ["sides", "values", "rejected"]), k)


def publish_metrics(metrics: DataFrame, brokers: str, topic: str) -> None:
    """Send each metric as an unkeyed Kafka message (at-least-once)."""
    (metrics.select(F.col("message").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


class MetricsPublisher:
    """``foreachBatch`` sink that sends the metrics of each interval once.

    An interval is closed when a message of a later one has arrived. What was
    sent is kept under ``<root>/sent``; a metric is sent again only if a late
    order changed it, also where that changes later rankings. A batch replayed
    after a crash may send its own metrics twice.
    """

    NAMES = ["sides", "values", "rejected"]

    def __init__(self, root: str, messages: DataFrame, send: Callable[[DataFrame], None]):
        self.parts = PartialAggregates(f"{root}/parts", {name: PARTS[name] for name in self.NAMES})
        self.examples = {name: PARTS[name](messages) for name in self.NAMES}
        self.sent, self.send = ChangeLog(f"{root}/sent"), send

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.parts(batch, batch_id)
        parts = {name: self.parts.read(spark, name, example) for name, example in self.examples.items()}
        metrics = order_metrics(parts)
        last = parts["sides"].agg(F.max("w.end")).scalar()
        sent = self.sent.read(spark, metrics.schema).filter(F.col("batch_id") < batch_id)
        known = sent.groupBy("window_end", "name").agg(F.max_by("message", "batch_id").alias("message"))
        self.sent(metrics.filter(F.col("window_end") < last).join(known, ["window_end", "name", "message"], "left_anti")
                  .select(metrics.columns), batch_id)
        self.send(self.sent.read(spark, metrics.schema).filter(F.col("batch_id") == batch_id).drop("batch_id"))


# --- Queries over a data folder: the table is read as a stream -------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_feed")


def buy_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return buy_flag_counts_from(spark, _feed(spark, data_dir), run_folder(spark, "buy_flag_counts"))


def side_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return side_counts_from(spark, _feed(spark, data_dir), run_folder(spark, "side_counts"))


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_totals_from(spark, _feed(spark, data_dir), run_folder(spark, "client_totals"))


def client_total_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    values = interval_values_from(spark, _feed(spark, data_dir), run_folder(spark, "client_snapshots"))
    return ops.client_total_snapshots(values)


def running_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    values = interval_values_from(spark, _feed(spark, data_dir), run_folder(spark, "running_top_clients"))
    return ops.running_top_clients_from_values(values)


def top_clients_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ranked_list(running_top_clients(spark, data_dir))


def order_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_metrics_from(spark, _feed(spark, data_dir), run_folder(spark, "order_metrics"))


def symbol_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bars per symbol and five minutes of arrival."""
    parts = run_parts(spark, _feed(spark, data_dir), run_folder(spark, "symbol_price_bars"), ["bars"])
    return ops.merged_price_bars(parts["bars"])


def main(argv: list[str] | None = None) -> None:
    """Long-lived order-metrics job: read the order topics as one stream and
    send the metrics of each closed interval to the output topic. With
    ``--totals``, a second stream keeps the total of every client there."""
    import argparse

    from kestrel.session import build_session
    from kestrel.sources.streams import stream_topics
    parser = argparse.ArgumentParser(description="Order metrics from an order topic")
    parser.add_argument("--brokers", required=True)
    parser.add_argument("--topics", required=True, help="comma-separated order topics")
    parser.add_argument("--output-topic", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--totals", help="folder for a keyed table of client totals")
    parser.add_argument("--every", default="6 seconds")
    args = parser.parse_args(argv)
    spark = build_session("order-metrics")
    raw = stream_topics(spark, args.brokers, args.topics.split(","))
    messages = unique_messages(raw.select("topic", "partition", "offset", "arrived", "value"))
    root = args.checkpoint.rstrip("/")
    every = {"processingTime": args.every}
    publisher = MetricsPublisher(root, messages, lambda metrics: publish_metrics(metrics, args.brokers, args.output_topic))
    start(messages, f"{root}/checkpoint", publisher, "append", trigger=every)
    if args.totals:
        start(running_totals(raw), f"{root}/totals-checkpoint", RunningTotals(args.totals), "update", trigger=every)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
