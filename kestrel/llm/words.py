"""Words of many texts at once, as hashes in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import ctypes
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd, so that its powers can be divided by modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SLICE = 1_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


BYTE_VALUES = np.where(IS_SPACE, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64)))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n - 1 of ``BASE``, or of its inverse, modulo 2**64."""
    held = 1 << max(16, int(n - 1).bit_length())
    return _powers(pow(BASE, -1, 2 ** 64) if inverse else BASE, held)[:n]


class Words:
    """The words of a column of texts, with A-Z in lower case if ``lower``; a
    null text has none.

    ``data`` holds all texts, each followed by a line feed; text k spans
    ``offsets[k]`` to ``offsets[k + 1] - 1``. Word i spans ``starts[i]`` to
    ``ends[i]`` and has ``hashes[i]``; text k has words ``first[k]`` to
    ``first[k + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        self.data = np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8)
        if lower:
            self.data = LOWER[self.data]
        self.offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in raw], dtype=np.int64)))
        space = np.concatenate(([True], IS_SPACE[self.data]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            upto = max(at + 1, int(np.searchsorted(self.ends, begin + SLICE, side="right")))
            part = BYTE_VALUES[self.data[begin:self.ends[upto - 1]]]
            part *= powers(len(part))
            starts = self.starts[at:upto] - begin
            out[at:upto] = np.add.reduceat(part, starts) * powers(len(part), inverse=True)[starts]
            at = upto
        return mixed(out)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; those that run past
        the end of a text mean nothing. Length: words - size + 1, or 0."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, dtype=np.uint64)
        total = np.concatenate(([np.uint64(0)], np.cumsum(self.hashes * powers(n), dtype=np.uint64)))
        return mixed((total[size:] - total[:-size]) * powers(n, inverse=True)[:n - size + 1])


def range_cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges begins in sorted hashes."""
    bounds = [(k << 64) // ranges for k in range(ranges)]
    return np.append(np.searchsorted(hashes, np.array(bounds, dtype=np.uint64)), len(hashes))


def release_memory() -> None:
    """Give back what Arrow and the C library hold for further batches. Python
    workers outlive their tasks, so call it at a task's end, or after each slice
    of texts where slices need much."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def squeezed(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second
    ones and so on, which suits small or similar numbers."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueezed(data: bytes, count: int, kind: type) -> np.ndarray:
    """``count`` numbers that ``squeezed`` was given."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).reshape(-1)


def text_blocks(docs: DataFrame, block_bytes: int = 8_000_000) -> int:
    """How many blocks of about ``block_bytes`` of text ``docs`` makes, and at
    least one for each shuffle partition."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, -(-total // block_bytes))
