"""Corpus operators against brute-force versions and round trips, on small
made-up texts with nulls, empty texts, copies and repeated rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import (embedding_dedup, katz, line_quality, near_dedup, packing, sentencepiece_bpe, sharding, simple8b,
                         substring_dedup, token_files, toxicity)
from kestrel.llm.sentencepiece_bpe import ByteBpe
from kestrel.llm.wordwise import SPLIT_PATTERN, WordwiseEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "kélmnprst" for b in "aeiou"]
    text = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 30, 90]))) for _ in range(40)]
    long = " ".join(rng.choices(vocabulary, k=200))
    copy = long.split()
    copy[100] = "other"
    return text + [long, long.upper().replace("É", "é"), " ".join(copy), f"head {long[:300]}\n\ttail", None, "", " \n "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "host", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[40], (None, "no id", None, None)],
                                 "doc_id long, text string, source string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def test_repeated_passages_match_brute_force(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    plain = docs.drop("n_words")
    got = {r["doc_id"]: WORD.findall(r["text"]) for r in substring_dedup.remove_repeated_passages(plain).collect()
           if r["doc_id"] not in (None, 40)}
    assert got == {i: words for i, words in want.items() if i != 40}
    assert substring_dedup.remove_repeated_passages(empty.drop("n_words")).count() == 0


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i for i, r in got.items() if i is not None and r["component_id"] == 40} == {40, 41, 42}
    assert got[44]["n_shingles"] == 0 and got[44]["kept"] and got[None]["kept"]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    rng = random.Random(11)
    template = [f"t{k}" for k in range(400)]
    texts = []
    for i in range(1500):
        own = [f"p{i}w{k}" for k in range(100)]
        texts.append(template + own)
        # A partner with part of the page's own words: similarity just over 0.75.
        texts.append(template + own[:30] + [f"q{i}w{k}" for k in range(70)])
    order = rng.sample(range(len(texts)), len(texts))
    rows = [(order[i], " ".join(t)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(frame).collect()}
    assert got == {order[i]: min(order[i - i % 2], order[i - i % 2 + 1]) for i in range(len(texts))}


def test_shingles_of_a_slice_are_those_of_its_rows():
    import pyarrow as pa
    column = pa.array(made_up_texts())
    sizes = np.diff(near_dedup.shingle_sets(column)[1])
    assert (np.diff(near_dedup.shingle_sets(column.slice(17))[1]) == sizes[17:]).all()


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((60, 16))
    x[30:40] = x[0] + 0.05 * rng.standard_normal((10, 16))
    x[41] = x[40]
    rows = [(i, v.tolist(), i % 2 if i < 30 else 0) for i, v in enumerate(x)]
    rows += [(60, None, 0), (61, [0.0] * 16, 0), (62, x[0].tolist(), None), (63, [float("nan")] * 16, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:60]])
    links = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    assert [got[i] for i in range(64)] == [*links, 0, 0, 0, 0]


def test_packed_words_round_trip():
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.integers(0, 2 ** w, 300, dtype=np.uint64) for w in (1, 7, 16, 33, 63)]
                            + [np.array([2 ** 64 - 1, 0], dtype=np.uint64)])
    lengths = np.array([0, 1, 700, 0, 801])
    words, block_words = simple8b.pack(values, lengths)
    assert (simple8b.unpack(words, block_words, lengths) == values).all()


def test_tokenizers_match_their_libraries(spark, docs, tmp_path):
    import base64

    import tiktoken
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    odd = ["", "a  b", " x\n\n y", "it's 1st, isn't it?!  ", "\x1c a b", "né" * 50, "<|endoftext|> .", "tab\t x"]
    frame = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark, path)
    ids = frame.select("doc_id", "text", bpe.encode(frame["text"]).alias("ids"))
    for row in ids.select("text", "ids", bpe.decode(ids["ids"]).alias("back")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == own.encode_ordinary(row["text"])
        assert row["back"].decode() == row["text"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    token_files.write_token_files(frame, os.path.join(folder, "byte_bpe_50k.json"), 2, str(tmp_path / "ids"))
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    want = [whole.encode(t, add_special_tokens=False).ids + [2] for t in odd]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == want


def test_shards_are_even_and_keep_equal_texts_together(docs, empty):
    rows = sharding.shard_documents(docs, 4).toPandas()
    assert len(rows) == docs.count() and rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharding.smallest_capacity(np.array([4, 1, 5, 3, 3]), 3) == 6
    assert sharding.shard_documents(empty, 4).count() == 0


def test_buckets_pad_least():
    counts = np.array([0, 5, 0, 1, 9, 0, 2])
    cost = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in enumerate(counts) if n)
    assert cost(packing.best_boundaries(counts, 2)) == min(cost([b, 6]) for b in range(1, 6))


def test_language_model_matches_a_plain_one(spark):
    rng = random.Random(8)
    words = "the a of cat dog runs sleeps red blue over".split()
    texts = [" ".join(rng.choices(words, range(10, 0, -1), k=rng.choice([0, 2, 9, 30]))) for _ in range(120)]
    texts += ["the zebra runs", "a yak a", "The CAT unseen word", "", None, "the zebra runs a yak zebra"]
    train = [i % 7 != 2 and i < 122 for i in range(len(texts))]
    frame = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(zip(texts, train))], "doc_id long, text string, train boolean")
    got = {r["doc_id"]: r for r in katz.score_documents(frame, "train").collect()}

    tokens = [[None, *(t or "").lower().split(), "</s>"] for t in texts]
    learnt = [t for t, k in zip(tokens, train) if k]
    single = Counter(w for t in learnt for w in t[1:])
    pairs = Counter(pair for t in learnt for pair in zip(t, t[1:]))
    seen = single | Counter({None: len(learnt)})
    total = single.total()

    def share(counts, n):
        factors = katz.discounts(np.array([sum(c == r for c in counts.values()) for r in range(1, 7)]))
        return n * (factors[n] if n <= 5 else 1)

    alone = {w: share(single, n) / (total + 1) for w, n in single.items()}
    unknown = 1 - sum(alone.values())
    given = {pair: share(pairs, n) / (seen[pair[0]] + 1) for pair, n in pairs.items()}

    def chance(history, word):
        if (history, word) in given:
            return given[history, word]
        followers = [w for h, w in given if h == history]
        left = 1 - sum(given[history, w] for w in followers)
        return left / (1 - sum(alone[w] for w in followers)) * alone.get(word, unknown)

    for history in [None, "the", "zebra", "unseen"]:
        assert sum(chance(history, word) for word in [*single, "unseen"]) == pytest.approx(1)
    for i, t in enumerate(tokens):
        assert got[i]["score"] == pytest.approx(sum(np.log10(chance(h, w)) for h, w in zip(t, t[1:])))
        assert got[i]["base_score"] == pytest.approx(
            sum(np.log10((single[w] + 1) / (total + len(single) + 1)) for w in t[1:]))


def test_language_model_scores_every_document(docs):
    from pyspark.sql import functions as F
    rows = katz.score_documents(docs.withColumn("train", F.col("doc_id") % 7 != 2), "train").collect()
    assert len(rows) == docs.count() and all(r["score"] < 0 and np.isfinite(r["score"]) for r in rows)


def test_quality_statistics(docs, empty):
    rows = {r["doc_id"]: r for r in line_quality.judge_documents(docs).collect()}
    assert rows[44]["n_words"] == 0 and rows[44]["base_failed"] and rows[40]["kept"] and rows[40]["n_words"] == 200
    assert line_quality.judge_documents(empty).count() == 0


def test_lines_count_once_per_distinct_document(spark):
    rng = random.Random(2)
    stock = [f"stock{a} line{a} number{a}".translate(str.maketrans("0123456789", "abcdefghij")) for a in range(60)]
    pages = ["\n".join(rng.sample(stock, 30)) for _ in range(300)]
    copied = "\n".join(f"own {a} {b}" for a in "abcde" for b in "klmnopqrst")
    rows = [(i, t, "host") for i, t in enumerate(pages + [copied] * 150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in line_quality.judge_documents(frame).filter("kept").collect()}
    assert kept == set(range(300, 450))


def test_lexicon_sees_through_disguise():
    lexicon = toxicity.Lexicon({" idiot": 5.0}, {" idiotes "})
    found = list(lexicon.densities(iter(["you 1d10t", "yоu idiоt", "idiotes", "fine", "", None])))
    assert [d > 0 for d in found] == [True, True, False, False, False, False]


def test_batches_hold_every_token_of_long_texts_once(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*made_up_texts(), "same", "same"]
    frame = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    packed = packing.pack_documents(frame, path, 7, max_length=50, buckets=3, batch_tokens=200)
    # The rows that are sorted and numbered hold keys and lengths, not a second copy of the tokens.
    numbered = [file for file in packed.inputFiles() if "/numbering/" in file]
    assert numbered and "ids" not in spark.read.parquet(*numbered).columns
    rows = packed.orderBy("doc_id", "n_tokens", "piece_start").collect()
    assert all(len(r["ids"]) == 4 * r["piece_length"] <= 4 * r["padded_length"] for r in rows)
    whole = Tokenizer.from_file(path)
    want = Counter(i for t in texts for i in [*whole.encode(t or "", add_special_tokens=False).ids, 7])
    assert Counter(i for r in rows for i in np.frombuffer(r["ids"], "<u4").tolist()) == want
    places = Counter((r["padded_length"], r["batch"], r["row_in_batch"]) for r in rows)
    assert max(places.values()) == 1 and all(length * (row + 1) <= 200 for length, _, row in places)


def test_words_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    signs = "aB1é \n\t  .,'sd-　\xa0ñ中\x1c\x85́²🙂\r"
    texts = ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(5000)] + ["a<|endoftext|>b", None]
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    with open(path, encoding="utf-8") as file:
        encode = token_files.text_encoder(file.read())
    calls = []
    learn, encode.encode = encode.encode, lambda words: calls.append(len(words)) or learn(words)
    for _ in range(2):  # the second time every word is known
        ids, lengths = encode(pa.array(texts))
        assert lengths.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]
    assert len(calls) == 1


def test_byte_bpe_gives_memory_back_after_each_slice(spark, monkeypatch):
    released = []
    monkeypatch.setattr(sentencepiece_bpe, "release_memory", lambda: released.append(1))
    monkeypatch.setattr(sentencepiece_bpe.F, "arrow_udf", lambda run, kind: lambda column: run)
    bpe = sentencepiece_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = list(bpe.encode(None)(iter([pa.array(["some words " * 50_000] * 6)])))
    assert len(released) == len(ids) > 1


def test_encoder_remembers_the_words_that_return():
    learned = []

    def encode(words):
        learned.extend(words.to_pylist())
        sizes = np.array([len(w) for w in words.to_pylist()])
        ids = np.frombuffer(b"".join(words.to_pylist()), np.uint8).astype(np.uint32)
        return ids, np.cumsum(sizes) - sizes, sizes

    encoder = WordwiseEncoder(encode, most=600)
    for i in range(200):
        texts = ["common words return", None, f"once{i:05} common"]
        ids, lengths = encoder(pa.array(texts))
        assert ids.astype(np.uint8).tobytes().decode() == "".join(t or "" for t in texts)
        assert lengths.tolist() == [len(t or "") for t in texts]
        assert encoder.words.nbytes <= 600
    assert learned.count(b" return") == 1 and len(learned) < 450
