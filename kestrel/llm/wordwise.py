"""Faster exact tokenizing of texts by encoding each distinct word once.

Byte-level BPE vocabularies split a text by a pattern before they merge. No
match of that pattern holds a visible character followed by white space, a
letter followed by another sign, or a digit followed by one. So a text can be
cut there, and its parts, which repeat a great deal, give the same ids alone.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 65) & (_BYTES <= 90) | (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
WHITE = np.isin(_BYTES, [9, 10, 13, 32])
# Bytes that end a visible character for certain: the last bytes of white space beyond ASCII are left out.
VISIBLE = ((_BYTES > 32) & (_BYTES < 127) | (_BYTES >= 0x80) & (_BYTES < 0xC0)
           & ~np.isin(_BYTES, [*range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]))
# A text is cut between two bytes whose entries here share a bit.
_BEFORE = (_LETTER * 1 + _DIGIT * 2 + VISIBLE * 4).astype(np.uint8)
_AFTER = ((_BYTES < 128) * (~_LETTER * 1 + ~_DIGIT * 2) + WHITE * 4).astype(np.uint8)


_held: dict = {}


def held(key: Hashable, build: Callable[[], T]) -> T:
    """What ``build`` gives, kept by this Python worker for later tasks until
    one asks for something else. So a job's memory ends with the next job."""
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def text_slices(texts: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """First text and number of texts of slices of about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    firsts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    yield from zip(firsts.tolist(), np.diff(firsts, append=len(texts)).tolist())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls laid end to end, and where each begins and the last ends."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts, none of them empty, and which of them each text
    begins with; a last entry holds their number. A null text has none."""
    data, offsets = text_bytes(pc.fill_null(texts, ""))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = _BEFORE[data[:-1]] & _AFTER[data[1:]] != 0
    cut[offsets] = True
    bounds = np.flatnonzero(cut).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return parts, np.searchsorted(bounds, offsets)


class WordwiseEncoder:
    """Maps texts to ids, as unsigned 32-bit integers laid end to end, and the
    number of ids of each text.

    ``encode`` does so for words as ``split_words`` gives them; it returns ids,
    and where the ids of each word begin and how many they are. When the
    remembered words take ``most`` bytes, those that no later call used again
    are forgotten: many words of a text never return.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]], most: int = 6_000_000):
        self.encode, self.most = encode, most
        self.words, self.used = pa.array([], pa.binary()), np.empty(0, bool)
        self.ids, self.starts, self.counts = (np.empty(0, kind) for kind in (np.uint32, np.int64, np.int64))

    def _forget(self) -> None:
        kept = self.used
        if self.words.filter(pa.array(kept)).nbytes > self.most // 2:
            kept = np.zeros_like(kept)
        self.words = self.words.filter(pa.array(kept))
        self.ids, ends = self._ids_of(np.flatnonzero(kept))
        self.starts, self.counts = ends[:-1], np.diff(ends)
        self.used = np.zeros(len(self.words), bool)

    def _ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of remembered words laid end to end, and where each word's begin and the last ones end."""
        counts = self.counts[places]
        ends = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[np.repeat(self.starts[places] - ends[:-1], counts) + np.arange(ends[-1])], ends

    def _learn(self, words: pa.Array) -> None:
        ids, starts, counts = self.encode(words)
        self.starts = np.concatenate((self.starts, starts + len(self.ids)))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))
        self.words = pa.concat_arrays([self.words, words])
        self.used = np.concatenate((self.used, np.zeros(len(words), bool)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, first = split_words(texts)
        coded = parts.dictionary_encode()
        place = pc.fill_null(pc.index_in(coded.dictionary, value_set=self.words), -1).to_numpy().copy()
        new = place < 0
        self.used[place[~new]] = True
        if new.any():
            place[new] = len(self.words) + np.arange(new.sum())
            self._learn(coded.dictionary.filter(pa.array(new)))
        ids, ends = self._ids_of(place[coded.indices.to_numpy()])
        if self.words.nbytes > self.most:
            self._forget()
        return ids, np.diff(ends[first])


def as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary value for each text: its ids, four little-endian bytes each."""
    offsets = np.concatenate(([0], 4 * np.cumsum(lengths))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets),
                                                             pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
