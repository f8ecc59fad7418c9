"""Toxicity scores from a weighted lexicon matched in disguise-proof text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.ordering import written
from kestrel.llm.wordwise import held
from kestrel.llm.words import release_memory

# Letters of other scripts that look like Latin ones, then digits and signs
# that stand for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeikvoptux")) | dict(
    zip("013457@$", "oieastas"))
# Anything else that isn't a letter separates words.
SEPARATORS = "\t\n\x0b\x0c\r!\"#%&'()*+,-./2689:;<=>?[\\]^_`{|}~\xa0¡«»¿–—‘’“”…"
FOLDING = str.maketrans(LOOKALIKES | dict.fromkeys(SEPARATORS, " ") | {"​": None, "‍": None, "\xad": None})

STEM_LENGTHS = range(4, 9)


def folded(text: str | None) -> str:
    """Lower-case text with lookalike letters and digits replaced, and every
    word between single spaces."""
    words = (text or "").lower().translate(FOLDING).split()
    return f" {' '.join(words)} " if words else " "


@dataclass
class Lexicon:
    """Terms with weights, phrases inside which no term counts, and the weight
    per word at which a text is as likely toxic as not. In both, a space
    stands for a word's edge."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    threshold: float = 0.05

    def _automaton(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in self.weights.keys() | self.exceptions:
            automaton.add_word(term, (len(term), None if term in self.exceptions else self.weights[term]))
        if automaton:
            automaton.make_automaton()
        return automaton

    def densities(self, texts: Iterator[str | None]) -> Iterator[float]:
        """Weight of the matched terms per word of each text."""
        automaton = held((frozenset(self.weights.items()), frozenset(self.exceptions)), self._automaton)
        for text in texts:
            plain = folded(text)
            found = [(end - length + 1, end, weight) for end, (length, weight) in automaton.iter(plain)] \
                if automaton else []
            total, excepted = 0.0, [(start, end) for start, end, weight in found if weight is None]
            for start, end, weight in found:
                if weight is not None and not any(a <= start and end <= b for a, b in excepted):
                    total += weight
            # A few words more keep one word of a very short text from deciding alone.
            yield total / (plain.count(" ") + 9)

    def score(self, text: Column) -> Column:
        """0 to 1, and 0.5 where the density equals the threshold."""
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                densities = self.densities(t.as_py() for t in batch)
                yield pa.array([d / (d + self.threshold) for d in densities], pa.float64())
            release_memory()

        return F.arrow_udf(run, "double")(text)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents per word and word beginning, summed over some
    documents at a time."""
    def counted(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
        terms = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
             pa.array([counts[0][t] for t in terms], pa.int64())], names=["term", "toxic", "other"])

    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = set(folded(text.as_py()).split())
            counts[toxic].update({f" {word} " for word in words}
                                 | {f" {word[:n]}" for word in words for n in STEM_LENGTHS if len(word) >= n})
            if len(counts[0]) + len(counts[1]) > 200_000:
                yield counted(counts)
                counts = (Counter(), Counter())
    yield counted(counts)
    del counts
    release_memory()


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_terms: int = 10_000,
                  least_documents: int = 4, least_weight: float = 2.5) -> Lexicon:
    """Learn a lexicon from labelled documents (doc_id, toxic 0 or 1).

    ``most_rows`` bounds the labelled documents used, a sample by hash of
    their ids; ``most_terms`` bounds the lexicon. A term is a word or the
    beginning of words; its weight is the logarithm of how much likelier it is
    in toxic documents. Words that begin like a term but are more common in
    other documents become exceptions. The threshold is the density that
    separates the sample's labels best. Without toxic labels nothing matches
    and all scores are 0.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, 0.95 * most_rows / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(most_rows)
    texts = written(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                    .select("text", "toxic"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    odds = (F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1.0))
            - F.log((F.col("other") + 0.5) / (sizes.get(0, 0) + 1.0)))
    terms = written(texts.repartition(F.xxhash64("text")).mapInArrow(_term_counts, "term string, toxic long, other long")
                    .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                    .filter(F.col("toxic") + F.col("other") >= least_documents).withColumn("weight", odds),
                    "toxicity-terms")
    chosen = (terms.filter((F.col("toxic") >= least_documents) & (F.col("weight") >= least_weight))
              .orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(most_terms).collect())
    weights: dict[str, float] = {}
    for row in sorted(chosen, key=lambda r: (len(r["term"]), r["term"])):
        term = row["term"]
        if not any(term[:n] in weights for n in range(2, len(term))):  # a shorter beginning says it already
            weights[term] = row["weight"]
    stems = [term for term in weights if not term.endswith(" ")]
    begins = F.lit(False)
    for n in {len(stem) for stem in stems}:
        begins |= F.substring("term", 1, n).isin([stem for stem in stems if len(stem) == n])
    exceptions = (terms.filter(F.col("term").endswith(" ") & (F.col("weight") < 0) & begins)
                  .orderBy(F.desc("other"), "term").limit(most_terms).collect())
    lexicon = Lexicon(weights, {row["term"] for row in exceptions})
    lexicon.threshold = _best_threshold(texts, lexicon)
    return lexicon


def _best_threshold(texts: DataFrame, lexicon: Lexicon) -> float:
    """The density that misjudges the fewest of these labelled texts."""
    density = lexicon.score(F.col("text"))  # rises with density; turned back below
    rows = sorted((r["score"] / max(1 - r["score"], 1e-9) * lexicon.threshold, r["toxic"])
                  for r in texts.select(density.alias("score"), "toxic").collect())
    wrong = best = sum(1 for _, toxic in rows if not toxic)
    threshold, k = 0.0, 0
    while k < len(rows):
        here = rows[k][0]
        while k < len(rows) and rows[k][0] == here:
            wrong += 1 if rows[k][1] else -1
            k += 1
        if wrong < best:
            best = wrong
            threshold = (here + rows[k][0]) / 2 if k < len(rows) else here * 2 + 1
    return threshold if math.isfinite(threshold) and threshold > 0 else 0.05
