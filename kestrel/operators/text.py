"""Word feeds: token counts, an inverted index, and windowed top terms.

Tokens are the pieces of a line between single spaces, empty pieces
dropped; case, punctuation and every other character are kept.

Sliding windows are computed from panes: counts are kept per (pane, token),
where a pane is a tumbling interval that divides the slide, and each pane is
added to the windows that contain it. That keeps streaming state at one row
per pane and token instead of one per window and token.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import space_tokens
from kestrel.operators.ranking import top_k_per_group, with_sequence
from kestrel.session import checkpoint_root

LINE_KEYS = ["partition", "offset"]
# Tasks that the tokens of one span of time are spread over.
SHARES = 8


def line_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``position`` (from 1)
    and ``token``."""
    return lines.select(*keep, F.posexplode(space_tokens("value")).alias("pos", "token")) \
        .select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "token")


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every token."""
    tokens = lines.select(F.explode(space_tokens("value")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def inverted_index(lines: DataFrame, doc_col: str = "key") -> DataFrame:
    """Per token, the documents holding it with their occurrence counts,
    sorted by document; lines without a document are left out."""
    tokens = (lines.filter(F.col(doc_col).isNotNull())
              .select(F.col(doc_col).alias("doc"), F.explode(space_tokens("value")).alias("token")))
    per_doc = tokens.groupBy("token", "doc").agg(F.count(F.lit(1)).alias("occurrences"))
    index = per_doc.groupBy("token").agg(
        F.sort_array(F.collect_list(F.struct("doc", "occurrences"))).alias("documents"))
    return index.select("token", F.size("documents").cast("bigint").alias("document_count"), "documents")


def inverted_index_blocks(lines: DataFrame, doc_col: str = "key", block_size: int = 10_000) -> DataFrame:
    """:func:`inverted_index` with the documents of a token in numbered blocks.

    All documents are numbered in order, and each ``block_size`` of them make a
    block. So no row lists more than that, a token found in most documents is
    spread over many tasks, and a token's blocks one after another give its
    whole sorted list. A block without the token has no row.
    """
    checkpoint_root(lines.sparkSession)
    found = lines.filter(F.col(doc_col).isNotNull()).withColumnRenamed(doc_col, "doc")
    # Stored, so that counting and numbering see the same partitions.
    docs = with_sequence(found.select("doc").distinct().orderBy("doc").checkpoint(), "number")
    block = F.floor((F.col("number") - 1) / block_size).cast("bigint").alias("block")
    per_doc = (found.select("doc", F.explode(space_tokens("value")).alias("token"))
               .groupBy("doc", "token").agg(F.count(F.lit(1)).alias("occurrences")))
    return (per_doc.join(docs.select("doc", block), "doc").groupBy("token", "block")
            .agg(F.sort_array(F.collect_list(F.struct("doc", "occurrences"))).alias("documents"))
            .select("token", "block", F.size("documents").cast("bigint").alias("document_count"), "documents"))


def pane_start(ts_col: str, seconds: int) -> F.Column:
    """Epoch seconds of the start of the ``seconds``-long pane holding ``ts_col``."""
    micros = F.unix_micros(F.col(ts_col))
    start = micros - F.pmod(micros, F.lit(seconds * 1_000_000))
    return (start / F.lit(1_000_000)).cast("bigint")


def pane_token_counts(lines: DataFrame, seconds: int = 2, ts_col: str = "arrived") -> DataFrame:
    """Token occurrences per pane: ``(pane, token, occurrences)``."""
    tokens = lines.select(pane_start(ts_col, seconds).alias("pane"),
                          F.explode(space_tokens("value")).alias("token"))
    return tokens.groupBy("pane", "token").agg(F.count(F.lit(1)).alias("occurrences"))


def pane_line_counts(lines: DataFrame, seconds: int = 2, ts_col: str = "arrived") -> DataFrame:
    """Lines per pane: ``(pane, messages)``."""
    return lines.groupBy(pane_start(ts_col, seconds).alias("pane")).agg(
        F.count(F.lit(1)).alias("messages"))


def coarser_panes(counts: DataFrame, seconds: int) -> DataFrame:
    """Merge pane counts into panes of ``seconds`` (a multiple of the old size)."""
    return (counts.groupBy((F.floor(F.col("pane") / seconds) * seconds).cast("bigint").alias("pane"), "token")
            .agg(F.sum("occurrences").alias("occurrences")))


def windows_from_panes(counts: DataFrame, length: int, slide: int, bucket: int | None = None) -> DataFrame:
    """Token counts per sliding window ``[start, start + length)``, windows
    starting at multiples of ``slide``, from pane counts whose pane size is
    ``slide``; a pane counts in the ``length / slide`` windows holding it.

    Each pane becomes two change points on the axis of window starts: its
    count enters at the first window holding it and leaves after the last.
    A running sum over the sorted points of a token gives the count of every
    window start up to the next point, so each (window, token) row is
    produced once, without summing expanded rows. Points are grouped by
    token and by ``bucket`` (a span of window starts, a multiple of
    ``slide``; 1800 of them unless given): a pane near a bucket edge is given
    to both buckets whose windows reach it, so every bucket is computed on its
    own and a frequent token is split by time. Panes are exchanged once, by
    bucket and ``SHARES`` of its tokens, so few tasks hold rows of one window
    and few rows are left to exchange when the windows are ranked.
    """
    bucket = bucket or 1800 * slide
    first = F.col("pane") - (length - slide)
    copies = F.sequence(F.floor(first / bucket).cast("bigint"), F.floor(F.col("pane") / bucket).cast("bigint"))
    placed = counts.select("token", "pane", "occurrences", F.explode(copies).alias("_bucket"),
                           F.pmod(F.xxhash64("token"), F.lit(SHARES)).alias("_share")).repartition("_bucket", "_share")
    enter = F.greatest(first, F.col("_bucket") * bucket)
    leave = F.least(F.col("pane"), (F.col("_bucket") + 1) * bucket - slide) + slide
    points = placed.select("token", "_bucket", "_share", F.explode(F.array(
        F.struct(enter.alias("at"), F.col("occurrences").alias("change")),
        F.struct(leave.alias("at"), (-F.col("occurrences")).alias("change")))).alias("p")
    ).groupBy("token", "_bucket", "_share", "p.at").agg(F.sum("p.change").alias("change"))
    w = Window.partitionBy("token", "_bucket", "_share").orderBy("at")
    runs = points.select(
        "token", "at",
        F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("occurrences"),
        F.lead("at").over(w).alias("next_at"))
    live = runs.filter(F.col("occurrences") > 0)
    starts = F.sequence(F.col("at"), F.col("next_at") - slide, F.lit(slide).cast("bigint"))
    rows = live.select("token", "occurrences", F.explode(starts).alias("start"))
    return rows.select(F.timestamp_seconds("start").alias("window_start"),
                       F.timestamp_seconds(F.col("start") + length).alias("window_end"),
                       "token", F.col("occurrences").cast("bigint").alias("occurrences"))


def windowed_top_terms(window_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tokens of each window, ties by token, with the window's
    number of distinct tokens."""
    distinct = window_counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_tokens"))
    top = top_k_per_group(window_counts, ["window_start"],
                          [F.col("occurrences").desc(), F.col("token").asc()], k)
    return (top.join(distinct, "window_start")
            .select("window_start", "window_end", F.col("rank").cast("int"), "token", "occurrences",
                    "distinct_tokens"))


def interval_counts(pane_lines: DataFrame, seconds: int) -> DataFrame:
    """Messages per tumbling interval, from line counts of equal panes."""
    return pane_lines.select(F.timestamp_seconds("pane").alias("window_start"),
                             F.timestamp_seconds(F.col("pane") + seconds).alias("window_end"),
                             F.col("messages").cast("bigint").alias("messages"))


def trending_report(panes: DataFrame, pane_lines: DataFrame, length: int = 60, slide: int = 2,
                    k: int = 10) -> DataFrame:
    """Rows ``(report, window_start, window_end, rank, token, value)``:
    'trending' top tokens of sliding windows, 'batch' top tokens of each
    interval, 'distinct' tokens per sliding window, 'messages' per interval."""
    trending = windowed_top_terms(windows_from_panes(panes, length, slide), k)
    batch = windowed_top_terms(windows_from_panes(panes, slide, slide), k)
    messages = interval_counts(pane_lines, slide)

    def entry(report: str, rank: Column, token: Column, value: str) -> Column:
        return F.struct(F.lit(report).alias("report"), rank.alias("rank"), token.alias("token"), F.col(value).alias("value"))

    # A window's first row also gives its number of tokens, so the windows are ranked once for both.
    none = F.lit(None).cast("string")
    top = entry("trending", F.col("rank"), F.col("token"), "occurrences")
    distinct = entry("distinct", F.lit(0), none, "distinct_tokens")
    entries = [(trending, F.explode(F.when(F.col("rank") == 1, F.array(top, distinct)).otherwise(F.array(top)))),
               (batch, entry("batch", F.col("rank"), F.col("token"), "occurrences")),
               (messages, entry("messages", F.lit(0), none, "messages"))]
    return reduce(DataFrame.unionByName, [
        rows.select("window_start", "window_end", found.alias("_entry")).select(
            "_entry.report", "window_start", "window_end", "_entry.rank", "_entry.token", "_entry.value")
        for rows, found in entries])
