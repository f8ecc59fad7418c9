"""Document quality from text statistics and from lines that many documents of
one host share. Built-in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.ordering import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _is_visible(line: Column) -> Column:
    return F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0


def normalised_line(line: Column) -> Column:
    """Lower case, digits as 0, white space trimmed and collapsed."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITE_SPACE, " ")
    return F.trim(plain)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds word and line statistics of ``text`` to ``docs``.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (visible
    lines equal to an earlier line), n_repeat_words (words inside a three-word
    window that the text holds more than once). All are 0 for a null or empty
    text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), _is_visible)
    df = docs.withColumn("_words", F.array_remove(F.split(text, WHITE_SPACE, -1), ""))
    df = (df.withColumn("n_words", F.size("_words").cast("long"))
          .withColumn("word_chars", F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"))
          .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
          .withColumn("_lines", lines)
          .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    starts = F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), F.col("n_words").cast("int") - 3))
    df = df.withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    # Most texts repeat no window, which a plain sort of numbers shows cheaply.
    df = df.withColumn("_repeats", F.size("_windows") > F.size(F.array_distinct("_windows")))
    df = df.withColumn("_placed", F.when(F.col("_repeats"), F.sort_array(
        F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))))
    df = df.withColumn("_at", F.sort_array(F.transform(
        F.filter("_placed", lambda x, k: (x["window"] == F.get("_placed", k - 1)["window"])
                 | (x["window"] == F.get("_placed", k + 1)["window"])), lambda x: x["at"])))
    # Each repeated window adds the words up to the next one, three at most.
    df = df.withColumn("n_repeat_words", F.coalesce(F.aggregate(
        F.transform("_at", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")))
    return df.drop("_words", "_lines", "_windows", "_repeats", "_placed", "_at")


def judge_documents(docs: DataFrame, most_documents: int = 100, least_left: float = 0.3,
                    least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, text, source).

    A document fails at once with fewer than ``least_words`` words or if over
    ``most_repeated`` of them lie in repeated three-word windows. Lines are
    compared by hash after normalising. A line that more than
    ``most_documents`` distinct documents of one source hold is removed from
    all of them; a document that keeps less than ``least_left`` of its visible
    text is rejected. Documents whose visible lines are all equal after
    normalising count as one, so that a document isn't rejected for having
    been copied; an edited copy counts as a document of its own.

    Returns doc_id, text_hash, the statistics, base_failed, removed_lines
    (numbers, from 0, of the lines to drop) and kept. A null source is a
    source of its own. The statistics are written to the shared checkpoint
    folder once, without texts.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(normalised_line(line)).alias("line"),
        F.length(F.translate(line, " \t\n\x0b\x0c\r", "")).alias("size")))
    rows = text_statistics(docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source")))
    rows = rows.withColumn("lines", F.filter(lines, lambda x: x["size"] > 0))
    rows = written(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines",
        F.xxhash64(F.transform("lines", lambda x: x["line"])).alias("original")), "line-quality")

    held = rows.select("row", "source", "original", F.inline("lines"))
    common = (held.groupBy("source", "line", "original").agg(F.lit(1).alias("one"))
              .groupBy("source", "line").agg(F.count("one").alias("documents"))
              .filter(F.col("documents") > most_documents).select("source", "line"))
    removed = (held.join(common, ["source", "line"]).groupBy("row")
               .agg(F.sum("size").alias("removed_chars"), F.sort_array(F.collect_list("at")).alias("removed_lines")))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("word_chars") - F.coalesce("removed_chars", F.lit(0))
    return (rows.drop("lines", "original", "source").join(removed, "row", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= least_left * F.col("word_chars")))
            .drop("row", "removed_chars"))


def remove_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of these ``numbers``; all of it if null."""
    kept = F.filter(F.split(text, "\n", -1), lambda _, at: ~F.array_contains(numbers, at))
    return F.when(numbers.isNull(), text).otherwise(F.array_join(kept, "\n"))
