"""Drawing the documents that are most like a target set of texts.

Texts are compared by their runs of one to three words, hashed into buckets. A
document's weight says how much likelier its buckets are in the target than in
the corpus. With noise from its id added, the highest scores are a random draw
by weight, the same in every run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.ordering import number_in_groups, written
from kestrel.llm.words import LOWER

# Letters and digits of ASCII, and every byte of other characters.
IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LONGEST_RUN = 3
# Runs with a word of more bytes are hashed one by one.
SHORT = 60


@lru_cache(maxsize=1)
def _registers() -> np.ndarray:
    """CRC-32 registers after 0, 1, 2... zero bytes, by the byte that each of
    the register's four places held before. CRCs of joined texts follow from
    them, because the register is linear."""
    table = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    out = np.empty((SHORT + 2, 4, 256), dtype=np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(1, len(out)):
        out[n] = table[out[n - 1] & 255] ^ out[n - 1] >> 8
    return out


def _moved(register: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``register`` after ``n`` more zero bytes."""
    table = _registers()
    return (table[n, 0, register & 255] ^ table[n, 1, register >> 8 & 255] ^ table[n, 2, register >> 16 & 255]
            ^ table[n, 3, register >> 24])


def word_runs(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of one to three consecutive words, joined
    by a space, and the number of words of each text.

    A-Z count as lower case. The bucket is the CRC-32 of the run's UTF-8 bytes
    modulo ``buckets``.
    """
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    data = LOWER[np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8)]
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in raw], dtype=np.int64)))
    inside = np.concatenate(([False], IN_WORD[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    text = np.searchsorted(offsets, starts, side="right") - 1
    n_words = np.bincount(text, minlength=len(raw))
    if not len(starts):
        return np.empty(0, np.int64), text, n_words

    # A word's register is the sum of those that its bytes leave at its end.
    place = np.flatnonzero(inside[1:])
    left = np.minimum(np.repeat(ends, lengths) - place, SHORT)
    word = np.bitwise_xor.reduceat(_registers()[left, 0, data[place]], np.cumsum(lengths) - lengths)
    short = np.minimum(lengths, SHORT)
    with_space = word ^ _registers()[short + 1, 0, 32]
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(LONGEST_RUN * (SHORT + 1))], dtype=np.uint32)
    found, owners = [], []
    register, length, is_long = word, short, lengths > SHORT
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            last = slice(size - 1, None)
            register = _moved(register[:-1], short[last] + 1) ^ with_space[last]
            length, is_long = length[:-1] + short[last] + 1, is_long[:-1] | (lengths[last] > SHORT)
        crc = register ^ zeros[length]
        whole = text[:len(crc)] == text[size - 1:]
        for i in np.flatnonzero(is_long & whole):
            crc[i] = zlib.crc32(b" ".join(data[starts[k]:ends[k]].tobytes() for k in range(i, i + size)))
        found.append(crc[whole] % np.uint32(buckets))
        owners.append(text[:len(crc)][whole])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), n_words


def _slices(batch: pa.RecordBatch | pa.Array, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch | pa.Array]:
    rows = max(1, int(len(batch) * most_bytes / max(batch.nbytes, 1)))
    return (batch.slice(first, rows) for first in range(0, len(batch), rows))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Runs of words per bucket over all rows of ``texts`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in _slices(batch):
                total += np.bincount(word_runs(part["text"], buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, n long").filter("n > 0")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # at most one row per bucket
    counts = np.zeros(buckets, dtype=np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> Column:
    """A column of n_words, n_features and weight for the texts of ``docs``.

    A bucket's gain is the logarithm, in whole thousandths, of how much
    likelier it is in ``target`` than in ``docs``, with one occurrence added to
    every bucket. A text's weight is the sum of gains over all its runs.
    """
    source, wanted = (bucket_counts(texts, buckets).astype(float) for texts in (docs, target))
    gains = np.floor(1000 * np.log((wanted + 1) * (source.sum() + buckets) / ((source + 1) * (wanted.sum() + buckets))))

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for texts in _slices(batch):
                bucket, owner, n_words = word_runs(texts, buckets)
                weights = np.bincount(owner, gains[bucket], len(texts)).astype(np.int64)
                parts.append((n_words, np.bincount(owner, minlength=len(texts)), weights))
            columns = [np.concatenate(column) for column in zip(*parts)] or [np.empty(0, np.int64)] * 3
            yield pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "n_words long, n_features long, weight long")("text")


def highest_threshold(rows: DataFrame, value: str, wanted: int, parts: int = 16) -> int:
    """The highest threshold that at least ``wanted`` rows reach, for a bigint
    column without nulls. Each job counts exactly how many rows reach each of
    some thresholds, and the search goes on between two of them."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        steps = sorted({low + (high - low) * k // parts + 1 for k in range(parts)})
        counts = rows.agg(*[F.count_if(F.col(value) >= step) for step in steps]).first()
        reached = [step for step, count in zip(steps, counts) if count >= wanted]
        missed = [step for step, count in zip(steps, counts) if count < wanted]
        low, high = max([low, *reached]), min([high, *[step - 1 for step in missed]])
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` per cent of ``docs`` (doc_id, text), those most like
    the texts of ``target``, with chances that follow their weights.

    Documents of fewer than ``least_words`` words are never drawn. The score is
    the weight plus Gumbel noise from a hash of ``seed`` and doc_id; the
    highest scores are drawn, ties by smaller doc_id. Returns doc_id,
    n_features, weight, score and rank (from 1; null if not drawn) of every
    row. A null text has no words; a null doc_id hashes as empty text and
    loses ties; repeated rows each count.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = docs.select("doc_id", importance_weights(docs, target).alias("of"))
    scored = written(scored.select(
        "doc_id", "of.n_words", "of.n_features", "of.weight", (F.col("of.weight") + noise).alias("score"),
        # The smallest id has the highest turned one.
        F.coalesce(F.bitwise_not("doc_id"), F.lit(-2 ** 63)).alias("turned")), "resampling")
    can = scored.filter(F.col("n_words") >= least_words)
    wanted = can.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score = highest_threshold(can, "score", wanted)
    tied = can.filter(F.col("score") == score)
    turned = highest_threshold(tied, "turned", wanted - can.filter(F.col("score") > score).count())
    drawn = (F.col("n_words") >= least_words) & (
        (F.col("score") > score) | ((F.col("score") == score) & (F.col("turned") >= turned)))
    ranked = number_in_groups(scored.filter(drawn).select(
        *columns, F.lit(0).alias("all"), (-F.col("score")).alias("down"), F.bitwise_not("turned").alias("id")),
        "all", ["down", "id"], "rank")
    # Rows that repeat the last doc_id may be more than wanted.
    rank = F.when(F.col("rank") < wanted, F.col("rank") + 1)
    return ranked.select(*columns, rank.alias("rank")).unionAll(
        scored.filter(~drawn).select(*columns, F.lit(None).cast("long")))
