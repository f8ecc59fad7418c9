"""A Katz backoff language model of word pairs, counted and applied in place.

The corpus is worked on in blocks. Counts live in tables partitioned by hash
range: words, then pairs, then the backoff weight of each history. A block
sends each table the distinct keys it holds, with its own counts, and gets the
corpus-wide values back as arrays. No table is gathered in one place.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import Words, mixed, range_cuts, squeezed, text_blocks, unsqueezed

# Good-Turing discounts apply up to this count.
DISCOUNTED = 5
BEGIN, END = np.uint64(1), np.uint64(2)
WORDS, PAIRS, HISTORIES = 0, 1, 2

# Pairs are told apart by this many leading bits of their hash.
PAIR_BITS = 48

QUESTION = "step int, block int, range int, n int, hashes binary, values binary"
ANSWER = "step int, block int, range int, values binary, totals array<bigint>"


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Factor for a count of r at index r, up to ``DISCOUNTED``, from the number
    of keys seen once, twice and so on. Where those are too few or irregular
    to give a factor between 0 and 1, half an occurrence is taken off."""
    n = np.concatenate(([0.0], count_of_counts.astype(float)))
    r = np.arange(1, DISCOUNTED + 1)
    factors = (r - 0.5) / r
    if n[1:].all():
        common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common < 1 else np.zeros(len(r))
        factors = np.where((turing > 0) & (turing < 1), turing, factors)
    return np.concatenate(([0.0], factors))


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0) * counts


class _Block:
    """Tokens of one block of documents; each text ends with an end token."""

    def __init__(self, table: pa.Table, answers: pa.Table | None, ranges: int):
        self.number, self.ranges = table["_block"][0].as_py(), ranges
        self.table = table.sort_by([("doc_id", "ascending"), ("_train", "ascending"), ("text", "ascending")])
        words = Words(self.table["text"], lower=True)
        self.lengths = words.counts() + 1
        ends = np.cumsum(self.lengths)
        tokens = np.full(int(ends[-1]), END)
        inner = np.ones(len(tokens), dtype=bool)
        inner[ends - 1] = False
        tokens[inner] = words.hashes
        self.doc = np.repeat(np.arange(len(ends)), self.lengths)
        self.train = self.table["_train"].to_numpy(zero_copy_only=False).astype(bool)
        before = np.append(BEGIN, tokens[:-1])
        before[ends[:-1]] = BEGIN
        keys, codes = np.unique(np.concatenate((tokens, before)), return_inverse=True)
        self.keys, self.token, self.history = keys, codes[:len(tokens)], codes[len(tokens):]
        self.learns = self.train[self.doc]
        self.answers = answers.to_pylist() if answers is not None else []

    def ask(self, step: int, hashes: np.ndarray, values: np.ndarray) -> pa.Table:
        cuts = range_cuts(hashes, self.ranges)
        asked = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "step": pa.array(np.full(len(asked), step, np.int32)),
            "block": pa.array(np.full(len(asked), self.number, np.int32)), "range": pa.array(asked.astype(np.int32)),
            "n": pa.array(np.diff(cuts)[asked].astype(np.int32)),
            "hashes": pa.array([squeezed(np.diff(hashes[cuts[r]:cuts[r + 1]], prepend=np.uint64(0))) for r in asked],
                               pa.binary()),
            "values": pa.array([squeezed(values[cuts[r]:cuts[r + 1]]) for r in asked], pa.binary())})

    def answer(self, step: int, hashes: np.ndarray, like: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table's value for each of ``hashes``, and the table's totals."""
        cuts, out, totals = range_cuts(hashes, self.ranges), np.zeros_like(like), np.zeros(DISCOUNTED + 3, np.int64)
        for row in self.answers:
            if row["step"] == step:
                begin, end = cuts[row["range"]], cuts[row["range"] + 1]
                n = (end - begin) * like[0].size
                out[begin:end] = unsqueezed(row["values"], n, like.dtype).reshape(-1, *like.shape[1:])
                totals = np.array(row["totals"])
        return out, totals

    def ask_words(self) -> pa.Table:
        counts = np.bincount(self.token[self.learns], minlength=len(self.keys))
        counts[self.keys == BEGIN] = self.train.sum()
        # The lowest bit tells that a text outside training has the word, which
        # matters, and is sent, only for words that training has at most once.
        outside = np.zeros(len(self.keys), dtype=bool)
        outside[self.token[~self.learns]] = outside[self.history[~self.learns]] = True
        return self.ask(WORDS, self.keys, counts * 2 + (outside & (counts < 2)))

    def know_words(self) -> None:
        packed, totals = self.answer(WORDS, self.keys, np.zeros(len(self.keys), np.int64))
        self.count, outside = packed >> 1, (packed & 1).astype(bool)
        self.n_tokens, self.n_words = int(totals[0]), int(totals[1])
        factors, held = discounts(totals[2:]), totals[2:2 + DISCOUNTED]
        # One occurrence more than seen is kept for words that training lacks.
        self.alone = discounted(self.count, factors) / (self.n_tokens + 1)
        self.unknown = (1 + ((1 - factors[1:]) * np.arange(1, DISCOUNTED + 1) * held).sum()) / (self.n_tokens + 1)
        self.alone[self.count == 0] = self.unknown
        # Other texts can need a pair of training only if each of its words occurs
        # twice there or also outside. Any other pair occurs once, in this block.
        self.wanted = (self.count >= 2) | (self.count == 1) & outside
        self.asked = self.wanted[self.token] & self.wanted[self.history]
        self.asked[0] = True  # every block gets the totals of pairs
        self.only_here = self.learns & ~self.asked
        pair = mixed(self.keys[self.history[self.asked]] * np.uint64(3) + self.keys[self.token[self.asked]])
        pair &= np.uint64(2 ** 64 - 2 ** (64 - PAIR_BITS))
        self.pairs, self.first, self.pair = np.unique(pair, return_index=True, return_inverse=True)

    def ask_pairs(self) -> pa.Table:
        own = np.bincount(self.pair[self.learns[self.asked]], minlength=len(self.pairs)).astype(np.int32)
        rows = self.ask(PAIRS, self.pairs, own)
        # The table needs the number of pairs that it doesn't hold.
        once = int(self.only_here.sum())
        return pa.concat_tables([rows, pa.table({
            "step": pa.array([PAIRS], pa.int32()), "block": pa.array([-1], pa.int32()),
            "range": pa.array([self.number % self.ranges], pa.int32()), "n": pa.array([once], pa.int32()),
            "hashes": pa.array([None], pa.binary()), "values": pa.array([None], pa.binary())})])

    def know_pairs(self) -> None:
        """Probability of each pair of training, given its first word."""
        packed, totals = self.answer(PAIRS, self.pairs, np.zeros(len(self.pairs), np.int32))
        counts, self.counts_here = packed >> 1, (packed & 1).astype(bool)
        at = np.flatnonzero(self.asked)[self.first]
        self.pair_history, self.pair_word = self.history[at], self.token[at]
        factors = discounts(totals[2:])
        self.given = discounted(counts, factors) / (self.count[self.pair_history] + 1)
        self.given_here = factors[1] / (self.count[self.history[self.only_here]] + 1)
        self.histories = np.flatnonzero(self.wanted & (self.keys != END))

    def ask_histories(self) -> pa.Table:
        stored = self.counts_here & (self.given > 0)
        history = np.concatenate((self.pair_history[stored], self.history[self.only_here]))
        word = np.concatenate((self.pair_word[stored], self.token[self.only_here]))
        given = np.concatenate((self.given[stored], self.given_here))
        sums = np.column_stack([np.bincount(history, weights, len(self.keys)) for weights in (given, self.alone[word])])
        return self.ask(HISTORIES, self.keys[self.histories], sums[self.histories])

    def score(self) -> pa.Table:
        taken, _ = self.answer(HISTORIES, self.keys[self.histories], np.zeros((len(self.histories), 2)))
        backoff = np.ones(len(self.keys))
        backoff[self.histories] = (1 - taken[:, 0]) / (1 - taken[:, 1])
        chance = backoff[self.history] * self.alone[self.token]
        given = self.given[self.pair]
        chance[np.flatnonzero(self.asked)[given > 0]] = given[given > 0]
        chance[self.only_here] = self.given_here
        n, count = len(self.lengths), self.count[self.token]
        base = np.log10((count + 1) / (self.n_tokens + self.n_words + 1))
        return pa.table({
            "doc_id": self.table["doc_id"], "trained_on": pa.array(self.train), "n_tokens": pa.array(self.lengths),
            "n_known": pa.array(np.bincount(self.doc[count > 0], minlength=n)),
            "train_tokens": pa.array(np.full(n, self.n_tokens)), "base_score": pa.array(np.bincount(self.doc, base, n)),
            "score": pa.array(np.bincount(self.doc, np.log10(chance), n))})


def _table_range(questions: pa.Table) -> pa.Table:
    """Corpus-wide values of one range of a table's keys, for every block that asks."""
    rows = questions.to_pylist()
    step, kind = rows[0]["step"], {WORDS: np.int64, PAIRS: np.int32, HISTORIES: np.float64}
    once = sum(r["n"] for r in rows if r["block"] < 0)
    rows = [r for r in rows if r["block"] >= 0]
    hashes = np.concatenate([np.cumsum(unsqueezed(r["hashes"], r["n"], np.uint64), dtype=np.uint64) for r in rows] or [np.empty(0, np.uint64)])
    values = np.concatenate([unsqueezed(r["values"], r["n"] * (2 if step == HISTORIES else 1), kind[step]) for r in rows] or [np.empty(0, kind[step])])
    keys, first, of = np.unique(hashes, return_index=True, return_inverse=True)
    totals = np.zeros(DISCOUNTED + 3, dtype=np.int64)
    if step == HISTORIES:
        pairs = values.reshape(-1, 2)
        out = np.column_stack([np.bincount(of, pairs[:, k], len(keys)) for k in (0, 1)])[of]
    else:
        if step == WORDS:
            outside, values = np.bincount(of, values & 1, len(keys)) > 0, values >> 1
        sums = np.bincount(of, values, len(keys)).astype(kind[step])
        seen = sums[keys != BEGIN]
        totals = np.concatenate(([seen.sum(), (seen > 0).sum()], [(seen == r).sum() for r in range(1, DISCOUNTED + 2)]))
        totals[2] += once
        out = sums[of]
        if step == WORDS:
            out = out * 2 + (outside & (sums == 1))[of]
        else:  # the lowest bit tells one block to count the pair for its history
            out = out * 2
            out[first] += 1
    parts = np.split(out, np.cumsum([r["n"] for r in rows])[:-1]) if rows else []
    answers = [{"step": step, "block": r["block"], "range": r["range"], "values": squeezed(p), "totals": None}
               for r, p in zip(rows, parts)]
    answers.append({"step": step, "block": -1, "range": questions["range"][0].as_py(), "values": None,
                    "totals": totals.tolist()})
    return pa.Table.from_pylist(answers, pa.schema([
        ("step", pa.int32()), ("block", pa.int32()), ("range", pa.int32()), ("values", pa.binary()),
        ("totals", pa.list_(pa.int64()))]))


def _answered(questions: DataFrame) -> DataFrame:
    """Every block's answers from one table, with the table's totals."""
    answers = questions.groupBy("range").applyInArrow(_table_range, ANSWER)
    totals = answers.filter("block < 0").groupBy("step").agg(F.array(*[F.sum(F.get("totals", F.lit(k))) for k in range(DISCOUNTED + 3)])
                                             .alias("totals"))
    return answers.filter("block >= 0").drop("totals").join(F.broadcast(totals), "step")  # one row of totals


def score_documents(docs: DataFrame, train: str) -> DataFrame:
    """Log10 probability of every text under a model of the rows where the
    boolean column ``train`` is true.

    Tokens are words with A-Z in lower case, then one end token per text; a
    null text is empty. A pair of words that training has, be it once, has its
    Good-Turing discounted share of its first word's occurrences; any other
    falls back to the second word's own discounted share, times the weight that
    makes the first word's followers sum to one. All words that training lacks count as
    one unknown word.

    Returns doc_id, trained_on, n_tokens, n_known (tokens that training has),
    train_tokens, base_score (add-one estimate of single words) and score.
    """
    blocks = text_blocks(docs)
    ranges = max(1, blocks // 4)  # rows exchanged: at most blocks times ranges
    grouped = docs.select("doc_id", "text", F.coalesce(F.col(train), F.lit(False)).alias("_train"), F.pmod(
        F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("_block")).groupBy("_block")

    def asking(*known: str, then: str):
        def run(table: pa.Table, answers: pa.Table | None = None) -> pa.Table:
            block = _Block(table, answers, ranges)
            for step in known:
                getattr(block, step)()
            return getattr(block, then)()
        return run

    def with_answers(answers: list[DataFrame]):
        return grouped.cogroup(reduce(DataFrame.unionAll, answers).groupBy("block"))

    ask_words, ask_pairs = asking(then="ask_words"), asking("know_words", then="ask_pairs")
    ask_histories = asking("know_words", "know_pairs", then="ask_histories")
    score = asking("know_words", "know_pairs", then="score")
    words = _answered(grouped.applyInArrow(lambda table: ask_words(table), QUESTION))
    pairs = _answered(with_answers([words]).applyInArrow(lambda table, answers: ask_pairs(table, answers), QUESTION))
    histories = _answered(with_answers([words, pairs]).applyInArrow(
        lambda table, answers: ask_histories(table, answers), QUESTION))
    return with_answers([words, pairs, histories]).applyInArrow(
        lambda table, answers: score(table, answers),
        "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
