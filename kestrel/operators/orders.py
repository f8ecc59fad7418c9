"""Stock-order messages: parsing, side counts, running client totals and
the running top clients.

A message is ``time,order_id,client_id,symbol,amount,price,side``; side
``B`` is a buy and anything else a sell. Totals are gross: buys and sells
both add ``amount * price``, summed as exact decimals so that the result
does not depend on arrival order. Digits beyond the 14th before the point and
the 10th after it are summed apart, as doubles, so that no order is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.parsing import DECIMAL_PATTERN, checked_integer, far_digits, near_digits, order_fields
from kestrel.operators.ranking import top_k_per_group

MESSAGE_KEYS = ["partition", "offset"]


def _fields(value):
    fields = order_fields(value)
    return fields, [F.get(fields, i) for i in range(7)]


def _typed_time(text):
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def _valid(fields, f):
    return ((F.size(fields) >= 7)
            & checked_integer(f[1], "bigint").isNotNull()
            & checked_integer(f[2], "bigint").isNotNull()
            & checked_integer(f[4], "int").isNotNull()
            & f[5].rlike(DECIMAL_PATTERN))


def parse_orders(messages: DataFrame, typed_time: bool = False,
                 keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Well-formed messages (column ``value``) as typed orders.

    Fields are split at ',', trailing empty fields dropped, trimmed of
    spaces; at least seven are needed and extra ones are ignored. With
    ``typed_time`` the first field must also be a 24-hour
    ``yyyy-MM-dd HH:mm:ss`` time, read as UTC, and becomes a timestamp.
    Columns ``keep`` (and ``arrived`` when present) are carried through.
    """
    fields, f = _fields(F.col("value"))
    carry = [c for c in list(keep) + ["arrived"] if c in messages.columns]
    time_col = _typed_time(f[0]) if typed_time else f[0]
    parsed = messages.select(
        *carry, time_col.alias("time"),
        checked_integer(f[1], "bigint").alias("order_id"),
        checked_integer(f[2], "bigint").alias("client_id"),
        f[3].alias("symbol"),
        checked_integer(f[4], "int").alias("amount"),
        near_digits(f[5]).alias("price_near"), far_digits(f[5]).alias("price_far"),
        F.when(f[5].rlike(DECIMAL_PATTERN), f[5].try_cast("double")).alias("price"),
        (f[6] == F.lit("B")).alias("buy"),
        _valid(fields, f).alias("_ok"))
    ok = F.col("_ok") & F.col("time").isNotNull() if typed_time else F.col("_ok")
    out = parsed.filter(ok)
    cols = [*carry, "time", "order_id", "client_id", "symbol", "amount", "price", "buy", "price_near", "price_far"]
    return out.select(*cols)


def rejected_orders(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Messages that :func:`parse_orders` (text time) rejects, unchanged."""
    fields, f = _fields(F.col("value"))
    return messages.filter(~F.coalesce(_valid(fields, f), F.lit(False))).select(*keep, "value")


def rejected_order_counts(messages: DataFrame) -> DataFrame:
    """Malformed messages per UTC hour of arrival and first fault found, where
    the time must be readable too."""
    fields, f = _fields(F.col("value"))
    ids = checked_integer(f[1], "bigint").isNotNull() & checked_integer(f[2], "bigint").isNotNull()
    reason = (F.when(F.size(fields) < 7, "too few fields").when(~ids, "bad id")
              .when(checked_integer(f[4], "int").isNull(), "bad amount")
              .when(~f[5].rlike(DECIMAL_PATTERN), "bad price").when(_typed_time(f[0]).isNull(), "bad time"))
    return (messages.select(interval("arrived", "1 hour").start.alias("hour"), reason.alias("reason"))
            .filter("reason IS NOT NULL").groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("messages")))


def price_bars(orders: DataFrame, every: str = "5 minutes") -> DataFrame:
    """First, highest, lowest and last price, amount and traded value of each
    symbol and arrival interval, in a form that :func:`merged_price_bars` adds up."""
    place = F.struct("arrived", "partition", "offset", "price")
    return (traded_value(orders).groupBy(interval("arrived", every).alias("w"), "symbol")
            .agg(F.min(place).alias("first"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(place).alias("last"), F.sum("amount").alias("volume"), *summed_value()))


def merged_price_bars(parts: DataFrame) -> DataFrame:
    """One bar per interval and symbol from the bars of several batches."""
    bars = parts.groupBy("w", "symbol").agg(
        F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last").alias("last"), F.sum("volume").alias("volume"), *summed_value())
    return bars.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol",
                       F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
                       "volume", whole_value(F.col("value"), F.col("far")).alias("turnover"))


def traded_value(orders: DataFrame) -> DataFrame:
    """Adds ``amount * price`` of each order, as ``value`` (exact) and ``far``
    (digits far from the point)."""
    return orders.withColumns({"value": F.col("amount").cast("decimal(10,0)") * F.col("price_near"),
                               "far": F.col("amount") * F.col("price_far")})


def summed_value() -> list[F.Column]:
    """Sums of both parts of traded values."""
    return [F.sum("value").alias("value"), F.sum("far").alias("far")]


def whole_value(value: F.Column, far: F.Column) -> F.Column:
    """Both parts of a traded value as one double."""
    return value.cast("double") + far


def client_totals(orders: DataFrame) -> DataFrame:
    """Gross traded value per client, as a double."""
    return (traded_value(orders).groupBy("client_id")
            .agg(whole_value(F.sum("value"), F.sum("far")).alias("total")))


def interval(ts_col: str, length: str) -> F.Column:
    """The tumbling interval of ``length`` (aligned to the epoch) holding ``ts_col``."""
    return F.window(ts_col, length)


def buy_flag_counts(orders: DataFrame, every: str = "2 seconds", ts_col: str = "arrived") -> DataFrame:
    """Orders per buy flag in each interval."""
    return (orders.groupBy(interval(ts_col, every).alias("w"), "buy")
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "buy", "orders"))


def side_label(buy_col: str = "buy") -> F.Column:
    return F.when(F.col(buy_col), F.lit("BUY")).otherwise(F.lit("SELL"))


def side_counts(orders: DataFrame, every: str = "6 seconds", ts_col: str = "arrived") -> DataFrame:
    """BUY and SELL orders in each interval; a side without orders has no row."""
    return (orders.groupBy(interval(ts_col, every).alias("w"), side_label().alias("name"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "name", "orders"))


def interval_client_values(orders: DataFrame, every: str = "6 seconds",
                           ts_col: str = "arrived") -> DataFrame:
    """Exact traded value per (interval end, client): the unit of state for
    running totals; orders of a hot client collapse to one row per interval."""
    return (traded_value(orders).groupBy(interval(ts_col, every).end.alias("interval_end"), "client_id")
            .agg(*summed_value()))


def _segments(values: DataFrame, every_seconds: int) -> DataFrame:
    """Each client's running total with the span of interval ends it holds
    for: from the interval it changed up to the interval before its next
    change (or the last interval end of the stream)."""
    w = Window.partitionBy("client_id").orderBy("interval_end")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    # The running sum is exact; it is turned into a double before any
    # expansion so the wide part of the plan carries and sorts plain doubles.
    running = values.select(
        "client_id", "interval_end",
        whole_value(F.sum("value").over(so_far), F.sum("far").over(so_far)).alias("total"),
        F.lead("interval_end").over(w).alias("next_end"))
    last_end = values.agg(F.max("interval_end")).scalar()
    step = F.expr(f"INTERVAL {every_seconds} SECONDS")
    return running.select("client_id", "total", F.col("interval_end").alias("seg_start"),
                          F.coalesce(F.col("next_end") - step, last_end).alias("seg_last"))


def client_total_snapshots(values: DataFrame, every_seconds: int = 6) -> DataFrame:
    """Running totals of every client seen so far, after every interval that
    holds orders, from per-(interval_end, client) values.

    Each client's running-total span is expanded to the interval ends it
    covers and kept where an interval holds orders. Work is proportional to
    the output (clients times intervals), not quadratic in orders.
    """
    step = F.expr(f"INTERVAL {every_seconds} SECONDS")
    segments = _segments(values, every_seconds)
    ends = values.select(F.col("interval_end").alias("snapshot_end")).distinct()
    expanded = segments.select(
        "client_id", "total",
        F.explode(F.sequence(F.col("seg_start"), F.col("seg_last"), step)).alias("snapshot_end"))
    return expanded.join(ends, "snapshot_end", "left_semi").select("snapshot_end", "client_id", "total")


def running_top_clients_from_values(values: DataFrame, k: int = 5, every_seconds: int = 6,
                                    block_intervals: int = 100) -> DataFrame:
    """The ``k`` largest running totals after every interval holding orders,
    without listing every client at every interval.

    The timeline is cut into blocks of ``block_intervals`` intervals. In a
    block, a client's total stays between its smallest and largest value
    there. The k-th largest smallest value among clients present for the
    whole block is a floor under the k-th largest total at every interval of
    the block, so only clients whose largest value reaches that floor can
    rank; only their spans are expanded. The result is exact.
    """
    span = every_seconds * block_intervals
    step = F.expr(f"INTERVAL {every_seconds} SECONDS")

    def block_of(c: F.Column) -> F.Column:
        return F.floor(F.unix_seconds(c) / span).cast("bigint")

    segments = _segments(values, every_seconds)
    by_block = segments.select(
        "*", F.explode(F.sequence(block_of(F.col("seg_start")), block_of(F.col("seg_last")))).alias("block"))
    block_start = F.timestamp_seconds(F.col("block") * span)
    per_client = by_block.groupBy("block", "client_id").agg(
        F.min("total").alias("low"), F.max("total").alias("high"),
        F.min("seg_start").alias("first_start"))
    present = per_client.filter(F.col("first_start") <= block_start)
    floors = (top_k_per_group(present, ["block"], [F.col("low").desc()], k)
              .filter(F.col("rank") == k).select("block", F.col("low").alias("floor")))
    candidates = (per_client.join(floors, "block", "left")
                  .filter(F.col("floor").isNull() | (F.col("high") >= F.col("floor")))
                  .select("block", "client_id"))
    kept = by_block.join(candidates, ["block", "client_id"], "left_semi")
    first = F.greatest(F.col("seg_start"), block_start)
    last = F.least(F.col("seg_last"), F.timestamp_seconds((F.col("block") + 1) * span - every_seconds))
    expanded = kept.select("client_id", "total", F.explode(F.sequence(first, last, step)).alias("snapshot_end"))
    ends = values.select(F.col("interval_end").alias("snapshot_end")).distinct()
    snapshots = expanded.join(ends, "snapshot_end", "left_semi")
    return running_top_clients(snapshots, k)


def running_top_clients(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest running totals of each snapshot, ties by client id."""
    ranked = top_k_per_group(snapshots, ["snapshot_end"],
                             [F.col("total").desc(), F.col("client_id").asc()], k)
    return ranked.select("snapshot_end", F.col("rank").cast("int"), "client_id", "total")


def ranked_list(top: DataFrame, group: str = "snapshot_end", name: str = "TOP5Clients") -> DataFrame:
    """Fold ranked client ids into one ``(name, values)`` row per group,
    values in rank order as decimal text (at most k elements per group)."""
    folded = top.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("client_id").cast("string").alias("id"))))
        .alias("ranked"))
    return folded.select(group, F.lit(name).alias("name"),
                         F.transform("ranked", lambda r: r["id"]).alias("values"))


def order_metrics(sides: DataFrame, top_list: DataFrame) -> DataFrame:
    """BUY / SELL counts and the top-client list per interval as metric
    messages ``name: v1,v2``."""
    side_rows = sides.select("window_end", "name",
                             F.array(F.col("orders").cast("string")).alias("values"))
    top_rows = top_list.select(F.col("snapshot_end").alias("window_end"), "name", "values")
    both = side_rows.unionByName(top_rows)
    return both.withColumn("message", F.concat(F.col("name"), F.lit(": "), F.array_join("values", ",")))
