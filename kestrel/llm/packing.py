"""Length buckets with the least padding, and token-budget batches in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.ordering import number_in_groups, written
from kestrel.llm.token_files import text_encoder, with_end
from kestrel.llm.words import release_memory, squeezed, unsqueezed
from kestrel.llm.wordwise import held, text_slices


def best_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise padding.

    ``counts[n]`` is the number of sequences of length ``n``. Each sequence
    is padded to its bucket's upper length. Dynamic programming over the
    lengths: the cheapest way to cover lengths up to ``n`` with one bucket
    more is the best last boundary before ``n``.
    """
    longest = int(np.flatnonzero(counts).max(initial=0))
    if not longest:
        return []
    rows = np.cumsum(counts[:longest + 1]).astype(np.float64)
    rows -= counts[0]
    lengths = np.arange(longest + 1)
    # Padding differs from the padded volume by a constant, so minimise that.
    cost, last = lengths * rows, []
    for _ in range(min(buckets, longest) - 1):
        step, chosen = np.empty_like(cost), np.empty(longest + 1, dtype=int)
        for n in lengths:
            options = cost[:n + 1] + n * (rows[n] - rows[:n + 1])
            chosen[n] = int(options.argmin())
            step[n] = options[chosen[n]]
        cost = step
        last.append(chosen)
    bounds, at = [longest], longest
    for chosen in reversed(last):
        at = int(chosen[at])
        if at and at != bounds[-1]:
            bounds.append(at)
    return bounds[::-1]


def pack_by_length(pieces: DataFrame, length: str, order: list[str], max_length: int = 4096,
                   buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """Group pieces of like length into batches of at most ``batch_tokens``
    tokens, padding included.

    ``length`` names a column of numbers from 1 to ``max_length``. Adds
    padded_length (the upper length of a piece's bucket), batch (its number in
    that bucket) and row_in_batch. ``order`` breaks ties and should tell rows
    apart; the driver receives the length histogram only, at most
    ``max_length`` rows.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold at least one sequence of max_length")
    seen = pieces.groupBy(F.col(length).alias("length")).count().toArrow()
    counts = np.zeros(max_length + 1, dtype=np.int64)
    counts[seen["length"].to_numpy()] = seen["count"].to_numpy()
    bounds = best_boundaries(counts, buckets)
    upper = F.array_min(F.filter(F.lit(bounds or [max_length]), lambda b: b >= F.col(length)))
    numbered = number_in_groups(pieces.withColumn("padded_length", upper), "padded_length", order, "_row")
    in_batch = F.floor(F.lit(batch_tokens) / F.col("padded_length"))
    return (numbered.withColumn("batch", F.floor(F.col("_row") / in_batch))
            .withColumn("row_in_batch", (F.col("_row") % in_batch).cast("int")).drop("_row"))


def _encoded_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int) -> Column:
    """For each text its n_tokens and its pieces, squeezed."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = held(shared.value, lambda: text_encoder(shared.value))
        for batch in batches:
            for first, count in text_slices(batch):
                ids, lengths = with_end(*encoded(batch.slice(first, count)), end_id)
                ends = np.cumsum(lengths).tolist()
                pieces = [[squeezed(ids[at:min(at + max_length, end)]) for at in range(start, end, max_length)]
                          for start, end in zip([0, *ends], ends)]
                yield pa.StructArray.from_arrays([pa.array(lengths), pa.array(pieces, pa.list_(pa.binary()))],
                                                 names=["n_tokens", "pieces"])
        release_memory()

    return F.arrow_udf(encode, "n_tokens long, pieces array<binary>")("text")


def _ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pieces, lengths in batches:
        yield pa.array([unsqueezed(piece, length, np.dtype("<u4")).tobytes()
                        for piece, length in zip(pieces.to_pylist(), lengths.to_pylist())], pa.binary())


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096, **limits: int) -> DataFrame:
    """``pack_by_length`` over documents (doc_id, text), by their BPE tokens.

    Returns doc_id, ids (binary, four little-endian bytes for each token of
    the piece), n_tokens of the document, piece_start and piece_length (the
    tokens a row stands for) and the columns that packing adds. Each text is
    followed by ``end_id``, so an empty or null one has length 1. A document
    longer than ``max_length`` becomes several pieces, so no token is dropped.

    Token ids are stored once, and exchanged once, in their squeezed form; only
    lengths and keys are sorted.
    """
    encoded = docs.select("doc_id", F.xxhash64("text").alias("_text"),
                          _encoded_pieces(docs, tokenizer_path, end_id, max_length).alias("_found"))
    start = F.col("_at").cast("long") * max_length
    pieces = written(encoded.select("doc_id", "_text", "_found.n_tokens", F.posexplode("_found.pieces").alias("_at", "ids"))
                     .select("doc_id", "_text", "n_tokens", start.alias("piece_start"),
                             F.least(F.col("n_tokens") - start, F.lit(max_length)).cast("int").alias("piece_length"),
                             F.monotonically_increasing_id().alias("_piece"), "ids"), "token-ids")
    packed = pack_by_length(pieces.drop("ids"), "piece_length", ["doc_id", "_text", "piece_start"], max_length, **limits)
    return (pieces.select("_piece", "ids").join(packed.hint("shuffle_hash"), "_piece")
            .select("doc_id", F.arrow_udf(_ids, "binary")("ids", "piece_length").alias("ids"), "n_tokens", "piece_start",
                    "piece_length", "padded_length", "batch", "row_in_batch"))
