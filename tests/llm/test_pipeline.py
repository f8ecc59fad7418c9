"""Every stage of the corpus pipeline on small made-up documents: nulls, empty
texts, repeated rows, rows of one id with other texts, clashing column names."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

CLASHING = ["id", "text_hash", "removed_lines", "copy", "row", "kept", "first", "n_words", "n_removed", "tree", "_text", "size",
            "ids", "batch"]


def made_up_rows():
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnr"]
    texts = [" ".join(rng.choices(words, k=90)) for _ in range(30)]
    copy = texts[3].split()
    copy[10] = "other"
    return [*((i, t, "a" if i % 2 else None) for i, t in enumerate(texts)), (3, texts[3], "a"), (40, " ".join(copy), "a"),
            (5, texts[29][::-1], "a"), (41, None, "a"), (42, "", None), (None, texts[7][::-1], "b"), (43, "tiny", "b"),
            (44, f"{texts[1]} {texts[2][::-1]}", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, source string")
    docs = docs.withColumn("lang", F.lit("en")).withColumn("n_chars", F.length("text").cast("long"))
    return docs.select("*", *[F.lit(name).alias(name) for name in CLASHING]).repartition(3)


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 0) for i in range(30)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(stage, spark, docs, labels):
    found = stage(spark, docs, labels)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(row[name] == name for row in rows for name in CLASHING)
    assert all(row["n_chars"] == (None if row["text"] is None else len(row["text"])) for row in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_stages_keep_clean_documents(spark, docs, labels):
    everything = sorted(((i, t) for i, t, _ in made_up_rows()), key=str)
    assert kept(corpus_pipeline.drop_toxic, spark, docs, labels) == everything
    assert kept(corpus_pipeline.drop_poor, spark, docs, labels) == [r for r in everything if len((r[1] or "").split()) >= 50]
    copies = kept(corpus_pipeline.drop_copies, spark, docs, labels)
    gone = [(3, made_up_rows()[3][1]), (40, made_up_rows()[31][1])]
    assert copies == sorted([*[r for r in everything if r not in gone], gone[0]], key=str)


def test_passages_go_from_later_documents(spark, docs, labels):
    found = dict(kept(corpus_pipeline.cut_repeats, spark, docs.filter("doc_id IN (1, 44)"), labels))
    texts = [t for _, t, _ in made_up_rows()]
    assert found == {1: texts[1], 44: texts[2][::-1]}


def test_batches_hold_every_token(spark, docs, labels):
    batches = corpus_pipeline.pack(spark, docs, labels).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [50256] for _, t, _ in made_up_rows())
    assert sorted(np.frombuffer(i, "<u4").tolist() for i in batches["ids"]) == want
    sizes = batches.groupby(["padded_length", "batch"])["padded_length"].sum()
    assert sizes.max() <= 65536
    assert not batches.duplicated(["padded_length", "batch", "row_in_batch"]).any()


def test_stages_accept_empty_tables(spark, docs, labels):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.filter("false"), labels).count() == 0
