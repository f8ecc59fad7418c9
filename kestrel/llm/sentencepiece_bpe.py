"""Byte-level BPE through a sentencepiece model written from a rank file.

A rank file lists byte strings in merge order. The model holds each of them as
a piece, one character per byte, scored by its negative rank, so that
sentencepiece merges the pair of lowest rank first, as the vocabulary means.
The model is never trained.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import release_memory
from kestrel.llm.wordwise import SPLIT_PATTERN, WordwiseEncoder, as_binary, held, text_slices

# Byte b stands in the model as the character U+0100 + b: no white space, no
# control characters, and none that sentencepiece treats specially.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]


def read_ranks(rank_file: bytes) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
    tokens = [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]
    if [int(rank) for _, rank in sorted(pairs, key=lambda p: int(p[1]))] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return tokens


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: text, unsigned integer or 32-bit float."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, "".join(BYTE_CHARS[b] for b in token).encode())
                     + _field(2, -float(rank)) + _field(3, normal)) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(40, len(tokens))
    # No leading space, no merging of spaces, no escaping of spaces.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


def _word_encoder(rank_file: bytes) -> WordwiseEncoder:
    import regex
    import sentencepiece

    tokens = read_ranks(rank_file)
    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    # White space is meant as Unicode defines it, without the separators U+001C to U+001F.
    pattern = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                            .replace(r"\S", r"\P{White_Space}"))

    def encode_piece(piece: str) -> list[int]:
        raw = piece.encode()
        rank = ranks.get(raw)
        return model.encode("".join(map(BYTE_CHARS.__getitem__, raw))) if rank is None else [rank]

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, ends = array("I"), [0]
        for word in words.cast(pa.string()).to_pylist():
            whole = word.removeprefix(" ").isalpha()
            for piece in [word] if whole else pattern.findall(word):
                ids.extend(encode_piece(piece))
            ends.append(len(ids))
        return np.array(ids, dtype=np.uint32), np.array(ends[:-1]), np.diff(ends)

    return WordwiseEncoder(encode)


class ByteBpe:
    """Column functions that encode texts to ids and decode ids to bytes.

    Ids are held as binary, four little-endian bytes each. A null or empty
    text has no ids; decoding them gives no bytes. Texts are encoded whole,
    however long; strings that look like special tokens are ordinary text.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as file:
            self._file = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        shared = self._file

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoded = held(shared.value, lambda: _word_encoder(shared.value))
            for batch in batches:
                for first, count in text_slices(batch, 1_000_000):
                    yield as_binary(*encoded(batch.slice(first, count)))
                    release_memory()

        return F.arrow_udf(run, "binary")(text)

    def decode(self, ids: Column) -> Column:
        shared = self._file

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = read_ranks(shared.value)
            for batch in batches:
                for first, count in text_slices(batch):
                    yield pa.array([b"".join(map(tokens.__getitem__, memoryview(i.as_py() or b"").cast("I")))
                                    for i in batch.slice(first, count)], pa.binary())
                    release_memory()

        return F.arrow_udf(run, "binary")(ids)
