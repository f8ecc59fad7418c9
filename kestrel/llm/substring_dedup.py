"""Removal of word sequences that occur earlier in the corpus.

Comparing every window of every document would move the whole corpus several
times over. Instead, short anchor windows are hashed only where the position
in the document, modulo a period, lies in a difference cover. For any two
positions, some shift shorter than the period puts both on the cover, so two
documents that share a long enough run of words share an anchor too. Only
windows that hold an anchor found elsewhere are compared in full.

Documents are worked on in blocks. Blocks and hash ranges exchange arrays of
hashes and bit masks, one row per pair, never one row per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from kestrel.llm.words import Words, range_cuts, release_memory, text_blocks

# Every number modulo the period is a difference of two cover positions.
PERIOD, COVER = 13, (0, 1, 3, 9)

QUESTION = "step int, block int, range int, hashes binary, owners binary"
ANSWER = "step int, block int, range int, flags binary"
ANCHORS, WINDOWS = 0, 1


class _Block:
    """The documents of one block, ordered by doc_id, then text."""

    def __init__(self, table: pa.Table, window: int, ranges: int):
        release_memory()  # of the block before
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window, self.ranges = window, ranges
        self.words = words = Words(self.table["text"])
        counts = words.counts()
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.place = np.arange(len(self.doc)) - words.first[self.doc]
        self.left = counts[self.doc] - self.place
        size = window - PERIOD + 1
        on_cover = np.isin(self.place % PERIOD, COVER) & (self.left >= size) & (counts[self.doc] >= window)
        self.anchors = np.flatnonzero(on_cover)
        self.anchor_hashes, self.anchor_of, times = np.unique(
            words.windows(size)[self.anchors], return_inverse=True, return_counts=True)
        self.repeated_here = times > 1

    def find_candidates(self, repeated_elsewhere: np.ndarray) -> None:
        """Windows around an anchor that occurs more than once."""
        repeated = self.anchors[(self.repeated_here | repeated_elsewhere)[self.anchor_of]]
        # A window may begin up to a period before its anchor, in the same document.
        change = np.zeros(len(self.doc) + 1, dtype=np.int64)
        np.add.at(change, repeated - np.minimum(PERIOD - 1, self.place[repeated]), 1)
        np.add.at(change, repeated + 1, -1)
        self.candidates = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (self.left >= self.window))
        self.window_hashes, self.window_first, self.window_of = np.unique(
            self.words.windows(self.window)[self.candidates], return_index=True, return_inverse=True)

    def question(self, step: int, block: int, hashes: np.ndarray, owners: np.ndarray | None) -> pa.Table:
        cuts = range_cuts(hashes, self.ranges)
        asked = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "step": pa.array(np.full(len(asked), step, np.int32)), "block": pa.array(np.full(len(asked), block, np.int32)),
            "range": pa.array(asked.astype(np.int32)),
            "hashes": pa.array([hashes[cuts[r]:cuts[r + 1]].tobytes() for r in asked], pa.binary()),
            "owners": pa.array([None if owners is None else owners[cuts[r]:cuts[r + 1]].tobytes() for r in asked],
                               pa.binary())})

    def answer(self, answers: pa.Table, step: int, hashes: np.ndarray) -> np.ndarray:
        """One flag for each of ``hashes``, from the answers for this block."""
        cuts, flags = range_cuts(hashes, self.ranges), np.zeros(len(hashes), dtype=bool)
        for row in answers.to_pylist():
            if row["step"] == step:
                begin, end = cuts[row["range"]], cuts[row["range"] + 1]
                flags[begin:end] = np.unpackbits(np.frombuffer(row["flags"], np.uint8), count=end - begin)
        return flags

    def owners(self) -> np.ndarray:
        """The doc_id at the first place of each candidate window; null comes last."""
        ids = self.table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[self.doc[self.candidates[self.window_first]]]

    def cleaned(self, holds_first: np.ndarray) -> pa.Table:
        """The documents without words in windows that occur earlier."""
        words = self.words
        original = np.zeros(len(self.candidates), dtype=bool)
        original[self.window_first] = holds_first
        again = self.candidates[~original]
        change = np.zeros(len(self.doc) + 1, dtype=np.int64)
        np.add.at(change, again, 1)
        np.add.at(change, again + self.window, -1)
        removed = np.cumsum(change[:-1]) > 0
        # A word goes together with the white space up to the next one.
        last = words.offsets[self.doc + 1] - 1
        until = np.minimum(np.append(words.starts[1:], len(words.data)), last)
        cut = np.zeros(len(words.data) + 1, dtype=np.int32)
        np.add.at(cut, words.starts[removed], 1)
        np.add.at(cut, until[removed], -1)
        keep = np.cumsum(cut[:-1]) == 0
        keep[words.offsets[1:] - 1] = False
        lengths = np.add.reduceat(keep, words.offsets[:-1], dtype=np.int64) if len(words.data) else []
        ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        texts = pa.LargeStringArray.from_buffers(len(self.table), pa.py_buffer(ends), pa.py_buffer(words.data[keep]))
        texts = pa.chunked_array([texts.cast(pa.string())])
        n_removed = np.bincount(self.doc[removed], minlength=len(self.table)).astype(np.int64)
        at = self.table.column_names.index("text")
        return (self.table.set_column(at, "text", texts).drop_columns(["_block"])
                .append_column("n_words", pa.array(words.counts().astype(np.int64)))
                .append_column("n_removed", pa.array(n_removed)))


def _answer(questions: pa.Table) -> pa.Table:
    """For one range of hashes: is an anchor found in several blocks, and which
    block holds the first place of a window?"""
    steps, flags = questions["step"].to_numpy(), [b""] * len(questions)
    for step in np.unique(steps):
        rows = np.flatnonzero(steps == step)
        parts = [np.frombuffer(questions["hashes"][int(k)].as_py(), np.uint64) for k in rows]
        hashes, bounds = np.concatenate(parts), np.cumsum([len(p) for p in parts])[:-1]
        if step == ANCHORS:
            _, of, times = np.unique(hashes, return_inverse=True, return_counts=True)
            flag = times[of] > 1
        else:
            owners = np.concatenate([np.frombuffer(questions["owners"][int(k)].as_py(), np.int64) for k in rows])
            order = np.lexsort((owners, hashes))
            flag = np.zeros(len(hashes), dtype=bool)
            flag[order] = np.concatenate(([True], np.diff(hashes[order]) != 0))
        for k, part in zip(rows, np.split(flag, bounds)):
            flags[k] = np.packbits(part).tobytes()
    return questions.select(["step", "block", "range"]).append_column("flags", pa.array(flags, pa.binary()))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word inside a window of ``window`` words that starts
    earlier too: in a document of smaller doc_id, or earlier in the same one.

    Windows are judged on the input texts, not on what removals leave. Returns
    all columns of ``docs`` with ``text`` shortened, and n_words and n_removed
    (words before, and words removed). White space beside kept words stays. A
    null text becomes an empty one. Rows of one doc_id are ordered by text; a
    null doc_id comes after all others. Hashes have 64 bits: unequal windows
    are taken as equal about once in 2**64 comparisons.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    blocks = text_blocks(docs)
    ranges = max(1, blocks // 4)  # rows exchanged: at most blocks times ranges
    columns = docs.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    result = StructType([f for f in docs.schema]).add("n_words", LongType()).add("n_removed", LongType())

    def ask_anchors(table: pa.Table) -> pa.Table:
        block = _Block(table, window, ranges)
        return block.question(ANCHORS, table["_block"][0].as_py(), block.anchor_hashes, None)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, window, ranges)
        block.find_candidates(block.answer(answers, ANCHORS, block.anchor_hashes))
        return block.question(WINDOWS, table["_block"][0].as_py(), block.window_hashes, block.owners())

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, window, ranges)
        block.find_candidates(block.answer(answers, ANCHORS, block.anchor_hashes))
        return block.cleaned(block.answer(answers, WINDOWS, block.window_hashes))

    # All three passes read the same shuffle of the documents.
    grouped = columns.groupBy("_block")
    anchors = grouped.applyInArrow(ask_anchors, QUESTION).groupBy("range").applyInArrow(_answer, ANSWER)
    windows = (grouped.cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, QUESTION)
               .groupBy("range").applyInArrow(_answer, ANSWER))
    return grouped.cogroup(anchors.unionAll(windows).groupBy("block")).applyInArrow(clean, result)
