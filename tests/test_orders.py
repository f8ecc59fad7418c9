"""Order parsing, and order streams checked against reference SQL, with a
restart in the middle of the stream."""

import os

import pytest

from kestrel.operators import orders as ops
from kestrel.plans import orders as plans
from kestrel.sources.streams import stream_parquet
from kestrel.streaming import orders as streams
from tests.conftest import assert_same, duck

BATCH = [
    (plans.parse_orders, plans.PARSE_ORDERS_SQL),
    (plans.parse_orders_typed, plans.PARSE_ORDERS_TYPED_SQL),
    (plans.rejected_orders, plans.REJECTED_ORDERS_SQL),
    (plans.order_quarantine_report, plans.ORDER_QUARANTINE_REPORT_SQL),
]

STREAMS = [
    (streams.buy_flag_counts, plans.BUY_FLAG_COUNTS_SQL),
    (streams.side_counts, plans.SIDE_COUNTS_SQL),
    (streams.client_totals, plans.CLIENT_TOTALS_SQL),
    (streams.client_total_snapshots, plans.CLIENT_TOTAL_SNAPSHOTS_SQL),
    (streams.running_top_clients, plans.RUNNING_TOP_CLIENTS_SQL),
    (streams.top_clients_list, plans.TOP_CLIENTS_LIST_SQL),
    (streams.symbol_price_bars, plans.SYMBOL_PRICE_BARS_SQL),
    (streams.order_metrics_stream, plans.ORDER_METRICS_STREAM_SQL),
]


@pytest.mark.parametrize("query,sql", BATCH + STREAMS, ids=[c[0].__name__ for c in BATCH + STREAMS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir).execute(sql).fetchall())


# Made-up order messages for the test.
MESSAGES = [
    "2024-01-01 12:00:00,1,7,AAA,10,2.50,B",
    "2024-01-01 20:00:01,2,7,AAA,4,5.00,S",
    "2024-01-01 20:00:02, 3 ,8,BBB,1,45.00, B",
    "2024-01-01 20:00:03,4,9,CCC,2,1.00,b,extra",
    "2024-01-01 20:00:04,5,9,CCC,two,1.00,B",
    "2024-01-01 20:00:05,6,9,CCC,2,1.00,",
    "2024-01-01 08:00:06 PM,7,9,CCC,1,1.5,B",
    "2024-01-01 20:00:07,8,9,CCC,1,1.,B",
    "",
]


def test_parse_by_hand(spark):
    msgs = spark.createDataFrame([(0, i, v) for i, v in enumerate(MESSAGES)],
                                 "partition int, offset bigint, value string")
    parsed = {r.order_id: r for r in ops.parse_orders(msgs).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 7, 8]
    assert parsed[3].buy is True and parsed[4].buy is False and parsed[2].buy is False
    typed = {r.order_id: r.time for r in ops.parse_orders(msgs, typed_time=True).collect()}
    assert sorted(typed) == [1, 2, 3, 4, 8] and typed[1].hour == 12
    assert sorted(r.offset for r in ops.rejected_orders(msgs).collect()) == [4, 5, 8]
    totals = {r.client_id: r.total for r in ops.client_totals(ops.parse_orders(msgs)).collect()}
    assert totals == {7: 45.0, 8: 45.0, 9: 4.5}


def test_long_prices_count(spark):
    """Made-up prices of more digits than an exact decimal holds."""
    prices = {1: ["100000000000000000", "5"], 2: ["0.00000000001"], 3: ["-123456789012345678", ".5"], 4: ["1" + "0" * 60]}
    rows = [(0, 10 * client + i, f"t,1,{client},A,1,{price},B") for client in prices for i, price in enumerate(prices[client])]
    orders = ops.parse_orders(spark.createDataFrame(rows, "partition int, offset bigint, value string"))
    totals = {r.client_id: r.total for r in ops.client_totals(orders).collect()}
    assert totals == {1: 1e17 + 5, 2: 1e-11, 3: -123456789012345677.5, 4: 1e60}


def test_stream_restart_equals_table(spark, tmp_path, sf001):
    """Feed the table as several files, stop after the first half, restart
    from the checkpoint with the rest: the result equals the whole table."""
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    src = tmp_path / "feed"
    feed.repartition(6, "partition").write.parquet(str(src / "all"))
    files = sorted(p for p in os.listdir(src / "all") if p.endswith(".parquet"))
    live = src / "live"
    live.mkdir()
    for name in files[:3]:
        os.link(src / "all" / name, live / name)
    folder = str(tmp_path / "run")
    stream = stream_parquet(spark, str(live), feed.schema, max_files_per_trigger=1)
    streams.client_totals_from(spark, stream, folder)
    for name in files[3:]:
        os.link(src / "all" / name, live / name)
    stream = stream_parquet(spark, str(live), feed.schema, max_files_per_trigger=1)
    got = streams.client_totals_from(spark, stream, folder)
    assert_same(got, duck(sf001).execute(plans.CLIENT_TOTALS_SQL).fetchall())


def test_pruned_top_clients_equal_full_ranking(spark):
    """Random per-interval values, negative ones included, over small blocks:
    the pruned ranking equals ranking every client at every interval."""
    import random
    from datetime import datetime, timedelta, timezone

    rng = random.Random(7)
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = []
    for interval in range(0, 400):
        for _ in range(rng.randint(0, 4)):
            rows.append((base + timedelta(seconds=6 * (interval + 1)), rng.randint(1, 30),
                         rng.randint(-50, 200)))
    values = spark.createDataFrame(rows, "interval_end timestamp, client_id bigint, value int") \
        .groupBy("interval_end", "client_id").agg({"value": "sum"}) \
        .withColumnRenamed("sum(value)", "value").selectExpr(
            "interval_end", "client_id", "CAST(value AS DECIMAL(38,10)) AS value", "0D AS far")
    full = ops.running_top_clients(ops.client_total_snapshots(values), 5)
    for block in (1, 3, 50):
        pruned = ops.running_top_clients_from_values(values, 5, block_intervals=block)
        assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, full.collect()))


def order_files(spark, sf0001, folder):
    """The order feed as three files by time of arrival, then one of late orders."""
    feed = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    late = "pmod(offset, 50) = 3"
    for hours in ("hour(arrived) < 9", "hour(arrived) BETWEEN 9 AND 15", "hour(arrived) > 15"):
        yield feed.schema, feed.filter(f"{hours} AND NOT {late}").coalesce(1).write.mode("append").parquet(folder)
    yield feed.schema, feed.filter(late).coalesce(1).write.mode("append").parquet(folder)


def test_totals_and_leaders_after_every_batch(spark, tmp_path, sf0001):
    folder, source = str(tmp_path / "run"), str(tmp_path / "feed")
    for schema, _ in order_files(spark, sf0001, source):
        totals = streams.client_totals_from(spark, stream_parquet(spark, source, schema), folder)
        want = sorted(totals.collect(), key=lambda r: (-r.total, r.client_id))[:5]
        batches = sorted(os.listdir(f"{folder}/leaders"), key=lambda name: int(name.split("=")[1]))
        leaders = spark.read.parquet(f"{folder}/leaders/{batches[-1]}").orderBy("rank").collect()
        assert [(r.client_id, r.total) for r in leaders] == [(r.client_id, r.total) for r in want]
    assert_same(totals.select("client_id", "total"), duck(sf0001).execute(plans.CLIENT_TOTALS_SQL).fetchall())


def test_metrics_are_sent_once_and_corrected(spark, tmp_path, sf0001):
    from kestrel.streaming.runner import run_to_end
    source, sent = str(tmp_path / "feed"), []
    for schema, _ in order_files(spark, sf0001, source):
        messages = streams.unique_messages(stream_parquet(spark, source, schema))
        publisher = streams.MetricsPublisher(str(tmp_path / "run"), messages, lambda metrics: sent.append(metrics.collect()))
        run_to_end(messages, str(tmp_path / "checkpoint"), publisher)
    rows = [(r.window_end, r.name, r.message) for batch in sent for r in batch]
    assert all(len(batch) == len({(r.window_end, r.name) for r in batch}) for batch in sent)
    whole = streams.order_metrics_stream(spark, sf0001).collect()
    last = max(r.window_end for r in whole)
    known, changes = {}, 0
    for end, name, message in rows:
        assert known.get((end, name)) != message  # never the same again
        changes += (end, name) in known
        known[end, name] = message
    assert changes > 0
    assert known == {(r.window_end, r.name): r.message for r in whole if r.window_end < last}
