"""Word-feed batch jobs and reference SQL for word and window results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import text as ops
from kestrel.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_feed").dropDuplicates(ops.LINE_KEYS)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_counts(text_lines(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inverted_index(text_lines(spark, data_dir))


def inverted_index_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inverted index for feeds of any number of documents: at most 10,000
    of them in a row."""
    return ops.inverted_index_blocks(text_lines(spark, data_dir))


# --- Reference SQL (DuckDB) -------------------------------------------------

_LINES = 'SELECT DISTINCT partition, "offset", key, arrived, value FROM text_feed'

_TOKEN_ROWS = f"""
SELECT partition, "offset", key, arrived, CAST(pos AS INTEGER) AS position, tokens[pos] AS token FROM (
  SELECT *, generate_subscripts(tokens, 1) AS pos FROM (
    SELECT *, list_filter(string_split(value, ' '), lambda x: x <> '') AS tokens FROM ({_LINES})))
"""

WORD_COUNTS_SQL = f"SELECT token, count(*) AS occurrences FROM ({_TOKEN_ROWS}) GROUP BY token"

INVERTED_INDEX_SQL = f"""
SELECT token, CAST(count(*) AS BIGINT) AS document_count,
       list({{'doc': key, 'occurrences': n}} ORDER BY key) AS documents
FROM (SELECT token, key, count(*) AS n FROM ({_TOKEN_ROWS}) WHERE key IS NOT NULL GROUP BY token, key)
GROUP BY token
"""

INVERTED_INDEX_BLOCKS_SQL = f"""
SELECT token, (number - 1) // 10000 AS block, CAST(count(*) AS BIGINT) AS document_count,
       list({{'doc': key, 'occurrences': n}} ORDER BY key) AS documents
FROM (SELECT token, key, count(*) AS n FROM ({_TOKEN_ROWS}) WHERE key IS NOT NULL GROUP BY token, key)
JOIN (SELECT key, row_number() OVER (ORDER BY key) AS number FROM (SELECT DISTINCT key FROM text_feed WHERE key IS NOT NULL))
USING (key)
GROUP BY token, block
"""

STREAM_TOKENS_SQL = f'SELECT partition, "offset", position, token FROM ({_TOKEN_ROWS})'

_SECONDS = "epoch_us(arrived) // 1000000"

MESSAGE_COUNTS_SQL = f"""
SELECT to_timestamp(({_SECONDS}) // 2 * 2) AS window_start, to_timestamp(({_SECONDS}) // 2 * 2 + 2) AS window_end,
       count(*) AS messages FROM ({_LINES}) GROUP BY ALL
"""


def window_counts_sql(length: int, slide: int) -> str:
    """Token counts per sliding window, each line expanded to its windows."""
    n = length // slide
    return f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + {length}) AS window_end, token, count(*) AS occurrences
FROM (SELECT ({_SECONDS}) // {slide} * {slide} - {slide} * i AS s, token
      FROM ({_TOKEN_ROWS}), range(0, {n}) r(i))
GROUP BY s, token
"""


def top_terms_sql(length: int, slide: int) -> str:
    return f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, token, occurrences, distinct_tokens FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, token) AS rank,
         count(*) OVER (PARTITION BY window_start) AS distinct_tokens
  FROM ({window_counts_sql(length, slide)}))
WHERE rank <= 10
"""


BATCH_TOP_TERMS_SQL = top_terms_sql(2, 2)
TRENDING_TERMS_SQL = top_terms_sql(60, 2)
TRENDING_TERMS_10S_SQL = top_terms_sql(10, 2)
SLIDING_WORD_COUNTS_SQL = window_counts_sql(600, 4)

TRENDING_TERMS_STREAM_SQL = f"""
SELECT 'trending' AS report, window_start, window_end, rank, token, occurrences AS value FROM ({TRENDING_TERMS_SQL})
UNION ALL SELECT 'batch', window_start, window_end, rank, token, occurrences FROM ({BATCH_TOP_TERMS_SQL})
UNION ALL SELECT DISTINCT 'distinct', window_start, window_end, 0, NULL, distinct_tokens FROM ({TRENDING_TERMS_SQL})
UNION ALL SELECT 'messages', window_start, window_end, 0, NULL, messages FROM ({MESSAGE_COUNTS_SQL})
"""
