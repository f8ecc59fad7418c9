"""From raw documents to training batches, one stage after another.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. All but the last return the columns of the
documents table; the last returns the batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm import line_quality, near_dedup, packing, queries, substring_dedup, toxicity
from kestrel.llm.ordering import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go; see ``toxicity``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(queries.crc32_remainder("doc_id", 5) != 0)
    lexicon = toxicity.learn_lexicon(docs, labels)
    return docs.filter(lexicon.score(F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that too many documents of a source share go, and so do documents
    that fail the quality rules; see ``line_quality``."""
    kept = (line_quality.judge_documents(docs).filter("kept").select("doc_id", "text_hash", "removed_lines")
            .dropDuplicates(["doc_id", "text_hash"]))
    return _joined(docs, kept, lambda row: line_quality.remove_lines(row["text"], F.col("removed_lines")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays, the one of smallest
    doc_id; see ``near_dedup``. Of equal rows, one stays."""
    firsts = near_dedup.near_duplicates(docs).filter("first").select("doc_id", "text_hash").distinct()
    equal = Window.partitionBy("doc_id", F.xxhash64("row.text")).orderBy(F.monotonically_increasing_id())
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    rows = rows.withColumn("copy", F.row_number().over(equal)).filter("copy = 1").select("row.*")
    return _joined(rows, firsts, lambda row: row["text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds go; see ``substring_dedup``."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return _unpacked(substring_dedup.remove_repeated_passages(rows), F.col("text"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of documents of like length, with their tokens; see ``packing``."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.END_OF_TEXT)


def _joined(docs: DataFrame, kept: DataFrame, text: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``docs`` that ``kept`` (doc_id, text_hash) names, with
    another text. Other columns of ``docs`` may have any name."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return _unpacked(rows.join(kept, same), text(F.col("row")), docs.columns)


def _unpacked(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns held in ``row``, with another text and n_chars to match."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select([new.get(name, F.col("row")[name]).alias(name) for name in columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read
    again before the next stage starts."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return docs
