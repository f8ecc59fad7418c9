"""Files of packed token ids in document order, and their reader."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm import simple8b
from kestrel.llm.ordering import BATCH_BYTES
from kestrel.llm.words import release_memory
from kestrel.llm.wordwise import VISIBLE, WHITE, WordwiseEncoder, text_bytes, text_slices
from kestrel.session import setting

FILE_SCHEMA = ("file_no int, doc_id bigint, start_in_file bigint, n_tokens bigint, "
               "block_words binary, words binary")


def text_encoder(tokenizer_json: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encodes texts: all their ids laid end to end, and how many each has. A null text has none."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.array([len(ids) for ids in found], dtype=np.int64)
        return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    parts = json.loads(tokenizer_json)
    splits = parts.get("pre_tokenizer") or {}
    if (splits.get("type") != "ByteLevel" or not splits.get("use_regex", True) or splits.get("add_prefix_space")
            or parts.get("normalizer")):
        return lambda texts: encode([text or "" for text in texts.to_pylist()])  # words may depend on their neighbours

    # A token of a byte-level vocabulary has one character for each byte.
    sizes = np.zeros(tokenizer.get_vocab_size() + 1, dtype=np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Words that begin with white space and end visibly are one text, which costs less than a text each.
        data, offsets = text_bytes(words)
        chained = WHITE[data[offsets[:-1]]] & VISIBLE[data[offsets[1:] - 1]]
        chain_bytes, ends = text_bytes(words.filter(pa.array(chained)))
        ids, lengths = encode([chain_bytes.tobytes().decode(), *words.filter(pa.array(~chained)).cast(pa.string()).to_pylist()])
        counts = np.empty(len(words), dtype=np.int64)
        counts[chained] = np.diff(np.searchsorted(np.cumsum(sizes[ids[:lengths[0]]]), ends, side="right"))
        counts[~chained] = lengths[1:]
        order = np.argsort(~chained, kind="stable")
        starts = np.empty_like(counts)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return ids, starts, counts

    return WordwiseEncoder(encode_words)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts and their numbers, with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id`` to each and write the ids to
    ``path`` in ascending doc_id order.

    File k holds the documents after those of file k - 1. A row is one
    document: its ids packed in 64-bit words (see ``simple8b``), the number of
    words of each block of ids (16 bits each), and where it starts in its file.
    A null text counts as empty. Null doc_ids come first; rows of one doc_id
    are ordered by text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = text_encoder(shared.value)
        file_no, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, count in text_slices(batch["text"]):
                part = batch.slice(first, count)
                ids, lengths = with_end(*encoded(part["text"]), end_id)
                words, block_words = simple8b.pack(ids, lengths)
                blocks = np.cumsum(-(-lengths // simple8b.BLOCK))
                cuts = np.concatenate(([0], np.cumsum(block_words)))[blocks]
                starts = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(part), file_no, np.int32)), part["doc_id"], pa.array(starts),
                    pa.array(lengths),
                    pa.array([b.astype("<u2").tobytes() for b in np.split(block_words, blocks[:-1])], pa.binary()),
                    pa.array([w.astype("<u8").tobytes() for w in np.split(words, cuts[:-1])], pa.binary()),
                ], names=["file_no", "doc_id", "start_in_file", "n_tokens", "block_words", "words"])
        release_memory()

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with setting(docs.sparkSession, *BATCH_BYTES):
        rows.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens and ids (binary, four little-endian bytes each)."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    offsets = (files.groupBy("file_no").agg(F.sum("n_tokens").alias("ids"))
               .select("file_no", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset")))

    def decode(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for n_tokens, block_words, words in batches:
            out = []
            for first in range(0, len(words), 500):
                lengths = n_tokens.slice(first, 500).to_numpy()
                ids = simple8b.unpack(np.frombuffer(b"".join(words.slice(first, 500).to_pylist()), "<u8"),
                                      np.frombuffer(b"".join(block_words.slice(first, 500).to_pylist()),
                                                    "<u2").astype(np.int64), lengths).astype("<u4")
                out += [i.tobytes() for i in np.split(ids, np.cumsum(lengths)[:-1])]
            yield pa.array(out, pa.binary())

    return (files.join(F.broadcast(offsets), "file_no")
            .select("doc_id", (F.col("offset") + F.col("start_in_file")).alias("start"), "n_tokens",
                    F.arrow_udf(decode, "binary")("n_tokens", "block_words", "words").alias("ids")))
