"""Corpus jobs over the tables of one folder: each takes a session and the
folder, works on the whole table and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (embedding_dedup, katz, line_quality, near_dedup, packing, resampling, sharding, substring_dedup,
                         token_files, toxicity)
from kestrel.llm.piece_bpe import PieceBpe
from kestrel.llm.sentencepiece_bpe import ByteBpe
from kestrel.session import run_folder


# Id of the special token that ends a text in the 50k byte-level vocabulary.
END_OF_TEXT = 50256


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, numbered within each."""
    docs = sharding.shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), 40)
    return docs.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    bpe = ByteBpe(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as packed token files and reads them back."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                  tokenizer_file("byte_bpe_50k.json"), 2, path)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text they decode to."""
    bpe = PieceBpe(spark, tokenizer_file("piece_bpe_32k.model"))
    ids = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{table}.parquet") for table in ("documents", "benchmark"))
    return resampling.resample(docs, target)


def crc32_remainder(doc_id: str, n: int):
    """Remainder by ``n`` of the CRC-32 of an id as text; a null id is empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % n


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(crc32_remainder("doc_id", 5) != 0)
    lexicon = toxicity.learn_lexicon(docs, labels)
    scored = docs.select("doc_id", (crc32_remainder("doc_id", 5) == 0).alias("held_out"),
                         lexicon.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    verdicts = line_quality.judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of each document after passages found earlier are removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = substring_dedup.remove_repeated_passages(docs)
    words = F.trim(F.regexp_replace("text", line_quality.WHITE_SPACE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_dedup.near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_hash", "first")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every vector of the embeddings table."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scores = katz.score_documents(docs.withColumn("train", crc32_remainder("doc_id", 7) != 2), "train")
    return scores.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches of like-sized documents, by their number of BPE tokens, with the tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
