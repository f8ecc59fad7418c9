"""Word-aligned packing of integers into 64-bit words.

The low four bits of a word are its selector. Selector s > 0 says that the
other 60 bits hold ``COUNTS[s]`` values of ``60 // COUNTS[s]`` bits each, the
first value lowest. Selector 0 is an escape: the next word holds one value of
up to 64 bits. Values are packed in blocks of ``BLOCK``, each starting on a
word of its own, so blocks can be packed and read side by side and any block
can be read without those before it.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK = 256


def block_bounds(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First value of each block and one past its last, for sequences of
    ``lengths`` laid end to end; no block spans two sequences."""
    blocks = -(-lengths // BLOCK)
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    starts = np.repeat(np.cumsum(lengths) - lengths, blocks) + within * BLOCK
    return starts, np.minimum(starts + BLOCK, np.repeat(np.cumsum(lengths), blocks))


def pack(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack sequences of ``lengths`` laid end to end in ``values``.

    Returns the words and the number of words of each block.
    """
    values = np.ascontiguousarray(values, dtype=np.uint64)
    starts, ends = block_bounds(np.asarray(lengths, dtype=np.int64))
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # The best selector at each position: the most values that all fit.
    n = len(values)
    selector = np.zeros(n, dtype=np.int8)
    position = np.arange(n, dtype=np.int32)
    left = np.repeat(ends.astype(np.int32), ends - starts) - position
    for s in range(len(COUNTS) - 1, 0, -1):
        wide = values >> np.uint64(WIDTHS[s]) != 0
        if s < len(COUNTS) - 1 and (1 - wide.mean()) ** COUNTS[s] < 0.001:
            continue  # hardly ever of use
        too_wide = np.where(wide, position, np.int32(n))
        clear = np.minimum.accumulate(too_wide[::-1])[::-1] - position
        selector[clear >= np.minimum(left, COUNTS[s])] = s
    # Walk all blocks together, one word of each at a time.
    at, block, step = starts.copy(), np.arange(len(starts)), 0
    begun, of_block = [], []
    while len(at):
        begun.append(at)
        of_block.append(block)
        at = at + COUNTS[selector[at]]
        going = at < ends[block]
        at, block, step = at[going], block[going], step + 1
    begun, of_block = np.concatenate(begun), np.concatenate(of_block)
    order = np.argsort(begun, kind="stable")
    begun, of_block = begun[order], of_block[order]
    chosen = selector[begun]
    size = np.where(chosen == 0, 2, 1)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), dtype=np.uint64)
    words[place] = chosen.astype(np.uint64)
    words[place[chosen == 0] + 1] = values[begun[chosen == 0]]
    for s in np.unique(chosen[chosen > 0]):
        mine = np.flatnonzero(chosen == s)
        end = ends[of_block[mine]]
        for k in range(COUNTS[s]):
            here = begun[mine] + k
            inside = here < end
            words[place[mine[inside]]] |= values[here[inside]] << np.uint64(4 + k * WIDTHS[s])
    return words, np.bincount(of_block, weights=size, minlength=len(starts)).astype(np.int64)


def unpack(words: np.ndarray, block_words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values that ``pack`` was given."""
    starts, ends = block_bounds(np.asarray(lengths, dtype=np.int64))
    if not len(starts):
        return np.empty(0, np.uint64)
    values = np.empty(int(ends[-1]), dtype=np.uint64)
    word = np.cumsum(block_words) - block_words
    at, end = starts.copy(), ends
    while len(at):
        chosen = (words[word] & np.uint64(15)).astype(np.int64)
        escaped = chosen == 0
        values[at[escaped]] = words[word[escaped] + 1]
        for s in np.unique(chosen[~escaped]):
            mine = np.flatnonzero(chosen == s)
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            for k in range(COUNTS[s]):
                here = at[mine] + k
                inside = here < end[mine]
                values[here[inside]] = words[word[mine[inside]]] >> np.uint64(4 + k * WIDTHS[s]) & mask
        at, word = at + COUNTS[chosen], word + 1 + escaped
        going = at < end
        at, word, end = at[going], word[going], end[going]
    return values
