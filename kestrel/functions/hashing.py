"""Seeded, repeatable bucket assignment.

A row's bucket depends only on its own values and a seed, so it is the same
on every retry, under any partitioning, and can be reproduced outside Spark:
take the text ``<seed>:<v1>,<v2>,...`` (nulls as empty text), its MD5, the
first eight hex digits as an unsigned number, modulo ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_text(seed: int | str, *cols: Column | str) -> Column:
    """``<seed>:<v1>,<v2>,...`` with values as plain text and nulls as ''."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit("")) for c in cols]
    return F.concat(F.lit(f"{seed}:"), F.concat_ws(",", *parts))


def md5_bucket(text: Column, n: int) -> Column:
    """First 8 hex digits of MD5(text) as an unsigned number, modulo ``n``."""
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(n).cast("bigint"))
