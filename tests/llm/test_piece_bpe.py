"""Merge rounds against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from kestrel.llm import piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up text parts that meet in unusual ways.
PARTS = ["a", "the", "in", "ing", " ", "  ", "\n", "\t", "é", "é", "日本", "語", "▁", "=", "--", "0", "00", "👩", "<s>", "<0x0A>",
         "\0", "xz", "abab", "Straße", "ﬁ"]


def texts():
    rng = random.Random(11)
    mixed = ["".join(rng.choices(PARTS, k=rng.choice([1, 4, 30, 300]))) for _ in range(400)]
    runs = [" " * n + end for n in range(0, 50, 3) for end in ("", "a", "\n", "▁.")]
    return [*mixed, *runs, "-" * 777, "a" * 3000, "ab " * 5000, "=" * 65 + "\n" * 9]


def test_ids_and_texts_match_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    bpe = piece_bpe.PieceBpe(spark, MODEL)
    docs = spark.createDataFrame([*enumerate(texts()), (-1, None)], "id long, text string").repartition(3)
    ids = docs.withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids")))
    for row in ids.collect():
        want = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert list(memoryview(row["ids"]).cast("I")) == want
        assert row["back"] == library.decode(want)


def test_odd_ids_decode_like_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    vocabulary = piece_bpe.Vocabulary(library.serialized_model_proto())
    rng = random.Random(2)
    made = [[rng.choice([*range(1, 259), 259, 28705, 264]) for _ in range(rng.choice([1, 2, 6]))] for _ in range(2000)]
    for ids in made:
        assert piece_bpe.decode_ids(vocabulary, ids) == library.decode(ids)


def test_other_models_are_refused():
    ranks = [bytes([b]) for b in range(256)]
    from kestrel.llm.sentencepiece_bpe import model_bytes

    with pytest.raises(ValueError):
        piece_bpe.Vocabulary(model_bytes(ranks))
