"""Tokenizing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(value: Column | str) -> Column:
    """Pieces of the text between single space characters, empty pieces
    dropped. Case, punctuation, tabs and other characters stay in tokens."""
    col = F.col(value) if isinstance(value, str) else value
    return F.filter(F.split(col, " ", -1), lambda t: t != F.lit(""))
