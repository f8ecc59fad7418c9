"""Short posts: projection, language reports, preview, tokens and hashed
term-count features.

A post is identified by ``id``; ``user.lang`` is the author's account
language, not a detected language of the text.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import top_k


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id; re-delivered copies collapse."""
    return posts.dropDuplicates(["id"])


def project_posts(posts: DataFrame) -> DataFrame:
    """``id, lang, name, text`` with lang and name from the author record."""
    return posts.select("id", F.col("user.lang").alias("lang"), F.col("user.name").alias("name"), "text")


def post_count(posts: DataFrame) -> DataFrame:
    return posts.agg(F.count_distinct("id").alias("posts"))


def top_languages(posts: DataFrame, at_least: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` commonest author languages among those with at least
    ``at_least`` posts; a missing language is one group, last among ties."""
    counts = (posts.groupBy(F.col("user.lang").alias("lang")).agg(F.count(F.lit(1)).alias("posts"))
              .filter(F.col("posts") >= at_least))
    ranked = top_k(counts, [F.col("posts").desc(), F.col("lang").asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int"), "lang", "posts")


def percent_half_up(part: F.Column, total: F.Column) -> F.Column:
    """``part / total * 100`` rounded to two places, halves away from zero,
    computed exactly in integers (both inputs are non-negative counts)."""
    a = (part * 20000 + total).cast("decimal(38,0)")
    b = (total * 2).cast("decimal(38,0)")
    hundredths = ((a - F.pmod(a, b)) / b).cast("bigint")
    return (hundredths / F.lit(100.0)).cast("double")


def language_share(top: DataFrame) -> DataFrame:
    """Each listed language's share of the listed posts. The total is a
    scalar subquery over the at most k listed rows."""
    total = top.agg(F.sum("posts")).scalar()
    return top.select("rank", "lang", "posts", percent_half_up(F.col("posts"), total).alias("pct"))


def preview(posts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` posts by creation time, then id; repeated rows count once.

    Only ids and times are sorted. The texts of those ``n`` posts are fetched
    afterwards, so no other text leaves its task."""
    first = posts.select("created_at", "id").distinct().orderBy("created_at", "id").limit(n)
    head = posts.join(F.broadcast(first), ["created_at", "id"], "left_semi").dropDuplicates(["id"])
    return head.select("id", "created_at", F.col("user.lang").alias("lang"),
                       F.col("user.name").alias("name"), "text")


def tokenize(posts: DataFrame) -> DataFrame:
    """``id, lang, tokens``: text (null as empty) lower-cased and split at
    each white-space character; trailing empty pieces are dropped."""
    prepared = posts.select("id", F.col("user.lang").alias("lang"),
                            F.coalesce(F.col("text"), F.lit("")).alias("_text"))
    tokens = Tokenizer(inputCol="_text", outputCol="tokens").transform(prepared)
    return tokens.select("id", "lang", "tokens")


def hashed_features(tokens: DataFrame, dim: int = 128) -> DataFrame:
    """Hashed term counts of ``tokens`` (MurmurHash3, seed 42, modulo dim),
    with no weighting and no normalisation."""
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=dim)
    return tf.transform(tokens).drop("tokens")
