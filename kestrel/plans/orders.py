"""Order-feed batch jobs: parse messages and list rejected ones; reference
SQL for the batch jobs and for every order stream result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import orders as ops
from kestrel.sources.tables import read_table


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, one row per (partition, offset)."""
    return read_table(spark, data_dir, "order_feed").dropDuplicates(ops.MESSAGE_KEYS)


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["partition", "offset", "time", "order_id", "client_id", "symbol", "amount", "price", "buy"]
    return ops.parse_orders(order_feed(spark, data_dir).drop("arrived")).select(*cols)


def parse_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["partition", "offset", "time", "order_id", "client_id", "symbol", "amount", "price", "buy"]
    return ops.parse_orders(order_feed(spark, data_dir).drop("arrived"), typed_time=True).select(*cols)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rejected_orders(order_feed(spark, data_dir))


def order_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and why order messages were malformed."""
    return ops.rejected_order_counts(order_feed(spark, data_dir))


# --- Reference SQL (DuckDB) -------------------------------------------------

_FIELDS = """
SELECT partition, "offset", arrived, value,
       list_transform(string_split(regexp_replace(value, ',+$', ''), ','), lambda x: trim(x, ' ')) AS f
FROM (SELECT DISTINCT partition, "offset", arrived, value FROM order_feed)
"""

_CHECKED = f"""
SELECT partition, "offset", arrived, value, f[1] AS time_text,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS order_id,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS client_id,
       f[4] AS symbol,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS amount,
       regexp_full_match(f[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AS price_ok,
       TRY_CAST(f[6] AS DECIMAL(24,10)) AS price_exact, TRY_CAST(f[6] AS DOUBLE) AS price_double,
       f[7] = 'B' AS buy, len(f) AS n
FROM ({_FIELDS})
"""

PARSED_ORDERS_SQL = f"""
SELECT partition, "offset", arrived, time_text, order_id, client_id, symbol, amount, price_exact,
       price_double AS price, buy
FROM ({_CHECKED})
WHERE n >= 7 AND order_id IS NOT NULL AND client_id IS NOT NULL AND amount IS NOT NULL
  AND coalesce(price_ok, false)
"""

PARSE_ORDERS_SQL = f"""
SELECT partition, "offset", time_text AS time, order_id, client_id, symbol, amount, price, buy
FROM ({PARSED_ORDERS_SQL})
"""

PARSE_ORDERS_TYPED_SQL = f"""
SELECT partition, "offset", t AS time, order_id, client_id, symbol, amount, price, buy FROM (
  SELECT *, CASE WHEN regexp_full_match(time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(time_text || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS t
  FROM ({PARSED_ORDERS_SQL}))
WHERE t IS NOT NULL
"""

REJECTED_ORDERS_SQL = f"""
SELECT partition, "offset", value FROM ({_CHECKED})
WHERE NOT (n >= 7 AND order_id IS NOT NULL AND client_id IS NOT NULL AND amount IS NOT NULL
           AND coalesce(price_ok, false))
"""

_SECONDS = "epoch_us(arrived) // 1000000"

BUY_FLAG_COUNTS_SQL = f"""
SELECT to_timestamp(({_SECONDS}) // 2 * 2) AS window_start, to_timestamp(({_SECONDS}) // 2 * 2 + 2) AS window_end,
       buy, count(*) AS orders
FROM ({PARSED_ORDERS_SQL}) GROUP BY ALL
"""

SIDE_COUNTS_SQL = f"""
SELECT to_timestamp(({_SECONDS}) // 6 * 6) AS window_start, to_timestamp(({_SECONDS}) // 6 * 6 + 6) AS window_end,
       CASE WHEN buy THEN 'BUY' ELSE 'SELL' END AS name, count(*) AS orders
FROM ({PARSED_ORDERS_SQL}) GROUP BY ALL
"""

CLIENT_TOTALS_SQL = f"""
SELECT client_id, CAST(sum(amount * price_exact) AS DOUBLE) AS total FROM ({PARSED_ORDERS_SQL}) GROUP BY client_id
"""

_INTERVAL_VALUES = f"""
SELECT ({_SECONDS}) // 6 * 6 + 6 AS e, client_id, sum(amount * price_exact) AS v
FROM ({PARSED_ORDERS_SQL}) GROUP BY ALL
"""

CLIENT_TOTAL_SNAPSHOTS_SQL = f"""
SELECT to_timestamp(ends.e) AS snapshot_end, c.client_id, CAST(sum(c.v) AS DOUBLE) AS total
FROM (SELECT DISTINCT e FROM ({_INTERVAL_VALUES})) ends
JOIN ({_INTERVAL_VALUES}) c ON c.e <= ends.e
GROUP BY ends.e, c.client_id
"""

RUNNING_TOP_CLIENTS_SQL = f"""
SELECT snapshot_end, CAST(rank AS INTEGER) AS rank, client_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_end ORDER BY total DESC, client_id) AS rank
  FROM ({CLIENT_TOTAL_SNAPSHOTS_SQL}))
WHERE rank <= 5
"""

TOP_CLIENTS_LIST_SQL = f"""
SELECT snapshot_end, 'TOP5Clients' AS name, list(CAST(client_id AS VARCHAR) ORDER BY rank) AS "values"
FROM ({RUNNING_TOP_CLIENTS_SQL}) GROUP BY snapshot_end
"""

ORDER_METRICS_STREAM_SQL = f"""
SELECT window_end, name, "values", name || ': ' || array_to_string("values", ',') AS message FROM (
  SELECT window_end, name, [CAST(orders AS VARCHAR)] AS "values" FROM ({SIDE_COUNTS_SQL})
  UNION ALL SELECT snapshot_end, name, "values" FROM ({TOP_CLIENTS_LIST_SQL}))
"""

ORDER_QUARANTINE_REPORT_SQL = f"""
SELECT to_timestamp(({_SECONDS}) // 3600 * 3600) AS hour,
       CASE WHEN n < 7 THEN 'too few fields' WHEN order_id IS NULL OR client_id IS NULL THEN 'bad id'
            WHEN amount IS NULL THEN 'bad amount' WHEN NOT price_ok THEN 'bad price' ELSE 'bad time' END AS reason,
       count(*) AS messages
FROM ({_CHECKED}) LEFT JOIN (SELECT partition, "offset", 1 AS good FROM ({PARSE_ORDERS_TYPED_SQL})) USING (partition, "offset")
WHERE good IS NULL GROUP BY ALL
"""

SYMBOL_PRICE_BARS_SQL = f"""
SELECT to_timestamp(({_SECONDS}) // 300 * 300) AS window_start, to_timestamp(({_SECONDS}) // 300 * 300 + 300) AS window_end,
       symbol, first(price ORDER BY arrived, partition, "offset") AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY arrived, partition, "offset") AS close, CAST(sum(amount) AS BIGINT) AS volume,
       CAST(sum(amount * price_exact) AS DOUBLE) AS turnover
FROM ({PARSED_ORDERS_SQL}) GROUP BY ALL
"""
