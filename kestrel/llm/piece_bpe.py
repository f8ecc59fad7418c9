"""SentencePiece BPE encoding in numpy, all words of a batch at once.

A text is cut where no piece of the vocabulary can reach across. The distinct
parts lie one after another in a flat array of symbols. Each round finds the
best pair of every part, merges it from the left and closes the gaps, until no
part has a pair left. Only the vocabulary comes from the sentencepiece model.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import mixed, powers

SPACE = 0x2581  # stands for a space in pieces
CODE_POINTS = 0x110000
NONE = np.iinfo(np.int64).max
# Characters encoded together; a longer text is encoded whole.
PART = 1_000_000


def _replaced_bytes(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _replaced_bytes)


class Vocabulary:
    """Pieces of a BPE model and every way to merge two symbols into a piece.

    A symbol is the id of a piece or, for a character that is none, its code
    point after the last id. ``pairs`` holds the mergeable pairs of symbols in
    order, ``ranks`` how early each is merged (equal scores, equal ranks) and
    ``merged`` the piece it gives.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        plain = {source.id_to_piece(i): i for i in ids if not (
            source.is_control(i) or source.is_unknown(i) or source.is_byte(i))}
        byte_ids = {source.id_to_piece(i): i for i in ids if source.is_byte(i)}
        space = chr(SPACE)
        if source.normalize("  Ａ ") != f"{space * 3}Ａ{space}" or len(byte_ids) != 256 \
                or any(source.is_unused(i) for i in ids) or any(space in p.lstrip(space) for p in plain):
            raise ValueError("needs a model with byte fallback, spaces only at the head of pieces, and no normalisation")
        self.begin, self.end, self.size = source.bos_id(), source.eos_id(), len(ids)
        self.byte_ids = np.array([byte_ids[f"<0x{b:02X}>"] for b in range(256)], dtype=np.uint32)
        self.symbols = np.arange(CODE_POINTS, dtype=np.int32) + self.size
        for piece, i in plain.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i

        order = {score: rank for rank, score in enumerate(sorted({source.get_score(i) for i in plain.values()}, reverse=True))}
        merges, neighbours = {}, set()
        for piece, i in plain.items():
            neighbours |= {(ord(x), ord(y)) for x, y in zip(piece, piece[1:])}
            for k in range(1, len(piece)):
                left, right = (plain.get(p, self.size + ord(p) if len(p) == 1 else None) for p in (piece[:k], piece[k:]))
                if left is not None and right is not None:
                    merges[left << 32 | right] = (order[source.get_score(i)], i)
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.ranks = np.array([merges[p][0] for p in sorted(merges)] + [NONE], dtype=np.int64)
        self.merged = np.array([merges[p][1] for p in sorted(merges)], dtype=np.int32)
        self.neighbours = np.array(sorted(x << 32 | y for x, y in neighbours), dtype=np.int64)
        self.alone = np.ones(CODE_POINTS, dtype=bool)
        self.alone[[x for pair in neighbours for x in pair]] = False
        # Pieces with a neighbour that they merge with as early as they are made.
        made = np.full(self.size + CODE_POINTS, -1)
        made[self.merged] = self.ranks[:-1]
        sides = np.array([self.pairs >> 32, self.pairs & 0xFFFFFFFF])
        self.hasty = np.zeros(self.size, dtype=bool)
        self.hasty[sides[made[sides] >= self.ranks[:-1]]] = True
        # If spaces merge after anything else and a long run of them begins
        # with the longest piece of spaces, runs can be cut at its length.
        runs = {len(p): i for p, i in plain.items() if set(p) == {space}}
        longest, lowest = max(runs), min(source.get_score(i) for i in plain.values())
        ids_of = [[]] + [source.encode(" " * n) for n in range(3 * longest)]
        self.longest_run = longest if all(source.get_score(i) == lowest for n, i in runs.items() if n > 1) and all(
            ids_of[n] == [runs[longest], *(ids_of[n - longest] or [runs[1]] * (n - longest))]
            for n in range(longest, 3 * longest)) else 0

        self.pieces = [source.id_to_piece(i).replace(space, " ").encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            self.pieces[i] = bytes([b])
        for i in ids:
            if source.is_control(i):
                self.pieces[i] = b""
            elif source.is_unknown(i):
                self.pieces[i] = source.decode([i]).encode()

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of these pairs in ``pairs``; -1 where two symbols don't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, at, -1)


def merge_rounds(vocabulary: Vocabulary, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the parts that begin at ``starts`` until no pair is left.

    Gives the remaining symbols and the places in ``symbols`` where they
    begin. The result is that of merging one pair at a time, the best first
    and the leftmost among equals: a round merges a part's best pair wherever
    it occurs, but stops behind a merge that makes a pair as good or better.
    """
    done: list[tuple[np.ndarray, np.ndarray]] = []
    places = np.arange(len(symbols))
    part = np.zeros(len(symbols), dtype=np.int64)
    part[starts] = 1
    part = np.cumsum(part) - 1
    pair = np.full(len(symbols), -1)
    inner = np.flatnonzero(part[1:] == part[:-1])
    pair[inner] = vocabulary.find(symbols[inner], symbols[inner + 1])
    while len(symbols):
        new = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sizes = np.diff(np.append(new, len(part)))
        ranks = vocabulary.ranks[pair]
        lowest = np.minimum.reduceat(ranks, new)
        ended = np.repeat(lowest == NONE, sizes)
        if ended.any():
            done.append((places[ended], symbols[ended]))
            places, symbols, part, pair = (x[~ended] for x in (places, symbols, part, pair))
            continue
        best = np.flatnonzero(ranks == np.repeat(lowest, sizes))
        # Where occurrences overlap, every second one counts, from the left.
        run = np.concatenate(([True], np.diff(best) > 1))
        count = np.arange(len(best))
        best = best[(count - np.maximum.accumulate(np.where(run, count, 0))) % 2 == 0]
        merged = vocabulary.merged[pair[best]]

        if vocabulary.hasty[merged].any():
            allowed = _in_turn(vocabulary, symbols, part, ranks, best, merged)
            best, merged = best[allowed], merged[allowed]

        symbols[best] = merged
        keep = np.ones(len(symbols), dtype=bool)
        keep[best + 1] = False
        now = np.cumsum(keep)[best] - 1
        places, symbols, part, pair = (x[keep] for x in (places, symbols, part, pair))
        changed = np.concatenate((now, now[now > 0] - 1))
        pair[changed] = -1
        changed = changed[changed + 1 < len(part)]
        changed = changed[part[changed] == part[changed + 1]]
        pair[changed] = vocabulary.find(symbols[changed], symbols[changed + 1])
    if not done:
        return symbols, places
    places, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(places)
    return symbols[order], places[order]


def _in_turn(vocabulary: Vocabulary, symbols: np.ndarray, part: np.ndarray, ranks: np.ndarray, best: np.ndarray,
             merged: np.ndarray) -> np.ndarray:
    """Which of the merges at ``best`` come before any that they give rise to
    in their part, taken from the left."""
    left, right = best - 1, np.minimum(best + 2, len(part) - 1)
    beside = symbols[left]
    chained = np.flatnonzero(np.diff(best) == 2)
    beside[chained + 1] = merged[chained]
    rises = np.zeros(len(best), dtype=bool)
    for held, pair in (((best > 0) & (part[left] == part[best]), (beside, merged)),
                       ((right == best + 2) & (part[right] == part[best]), (merged, symbols[right]))):
        rises[held] |= vocabulary.ranks[vocabulary.find(pair[0][held], pair[1][held])] <= ranks[best[held]]
    before = np.cumsum(rises) - rises
    first = np.concatenate(([True], np.diff(part[best]) > 0))
    return before == before[np.maximum.accumulate(np.where(first, np.arange(len(best)), 0))]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its length, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[np.ndarray]:
    """Ids of each text, without begin and end ids."""
    spaced = [f" {text}" if text else "" for text in texts]
    chars = np.frombuffer("".join(spaced).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    chars[chars == 32] = SPACE
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in spaced], dtype=np.int64)))
    if not len(chars):
        return [np.empty(0, np.uint32) for _ in texts]
    space, alone = chars == SPACE, vocabulary.alone[chars]
    cut = np.ones(len(chars), dtype=bool)
    cut[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    cut[bounds[:-1][bounds[:-1] < len(chars)]] = True
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(chars)))

    factors = powers(len(chars))
    hashes = np.add.reduceat(mixed(chars.view(np.uint64) + np.uint64(1)) * factors, starts)
    hashes *= powers(len(chars), inverse=True)[starts]
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)

    # The distinct words, cut again between characters that no piece joins.
    sizes = lengths[first]
    flat = chars[_spread(starts[first], sizes)]
    ends = np.cumsum(sizes)
    begins = ends - sizes
    cut = np.zeros(len(flat), dtype=bool)
    cut[begins] = True
    keys = flat[:-1] << 32 | flat[1:]
    at = np.minimum(np.searchsorted(vocabulary.neighbours, keys), len(vocabulary.neighbours) - 1)
    cut[1:] |= vocabulary.neighbours[at] != keys
    if vocabulary.longest_run:
        place = np.arange(len(flat)) - np.repeat(begins, sizes)
        cut |= (flat == SPACE) & (place % vocabulary.longest_run == 0)
    symbols, places = merge_rounds(vocabulary, vocabulary.symbols[flat], np.flatnonzero(cut))

    # A character that is no piece becomes its bytes.
    width = np.ones(len(symbols), dtype=np.int64)
    unknown = np.flatnonzero(symbols >= vocabulary.size)
    raw = [chr(c).encode() for c in (symbols[unknown] - vocabulary.size).tolist()]
    width[unknown] = [len(r) for r in raw]
    ids = np.repeat(symbols, width).astype(np.uint32)
    if raw:
        ids[_spread((np.cumsum(width) - width)[unknown], width[unknown])] = vocabulary.byte_ids[
            np.frombuffer(b"".join(raw), np.uint8)]
    upto = np.concatenate(([0], np.cumsum(width)))
    word_ends = upto[np.searchsorted(places, ends)]
    word_begins = upto[np.searchsorted(places, begins)]

    counts = (word_ends - word_begins)[word]
    ids = ids[_spread(word_begins[word], counts)]
    total = np.concatenate(([0], np.cumsum(counts)))
    return np.split(ids, total[np.searchsorted(starts, bounds[1:-1])])


def decode_ids(vocabulary: Vocabulary, ids: Iterable[int]) -> str:
    """The text of these ids, without the space that encoding puts in front."""
    raw = b"".join(map(vocabulary.pieces.__getitem__, ids))
    if raw[:1] == b" " and next(i for i in ids if vocabulary.pieces[i]) != vocabulary.byte_ids[32]:
        raw = raw[1:]
    return raw.decode(errors="each-byte")


class PieceBpe:
    """Column functions that encode texts to ids and decode ids to texts.

    Ids are held as binary, four little-endian bytes each, between the
    model's begin and end ids. A null text counts as empty and has these two
    alone. Decoding drops them, and the space that encoding put in front;
    bytes that form no character become U+FFFD each; null ids give an empty text.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        with open(model_path, "rb") as file:
            self._vocabulary = spark.sparkContext.broadcast(Vocabulary(file.read()))

    def encode(self, text: Column) -> Column:
        shared = self._vocabulary

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = shared.value
            begin, end = (np.array([i], "<u4").tobytes() for i in (vocabulary.begin, vocabulary.end))

            def encoded(texts: list[str]) -> list[bytes]:
                return [begin + ids.astype("<u4").tobytes() + end for ids in encode_texts(vocabulary, texts)]

            for batch in batches:
                held, size = [], 0
                for text in batch:
                    held.append(text.as_py() or "")
                    size += len(held[-1])
                    if size >= PART:
                        yield pa.array(encoded(held), pa.binary())
                        held, size = [], 0
                if held:
                    yield pa.array(encoded(held), pa.binary())

        return F.arrow_udf(run, "binary")(text)

    def decode(self, ids: Column) -> Column:
        shared = self._vocabulary

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array([decode_ids(shared.value, memoryview(i.as_py() or b"").cast("I")) for i in batch], pa.string())

        return F.arrow_udf(run, "string")(ids)
