"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.ordering import written


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of each node, itself included."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``component``) of every ``id`` in ``links``.

    ``links`` has two bigint columns, a and b, in either order. Alternating
    star contraction: each node hands its larger neighbours to its smallest
    one, then its smaller neighbours likewise, until every node points at the
    root of its component. A few rounds do, also for long chains. Every round
    is written to the shared checkpoint folder; the driver sees two numbers.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = written(links, "components"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct())
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        low = _nearest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(low.select("a", F.col("low").alias("b"))).filter("a != b").distinct())
        links = written(small, "components")
