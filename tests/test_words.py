"""Word counts, the inverted index and the word-feed streams against
reference SQL, plus restart checks."""

import os

import pytest

from kestrel.operators import text as ops
from kestrel.plans import words as plans
from kestrel.sources.streams import stream_parquet
from kestrel.streaming import words as streams
from tests.conftest import assert_same, assert_same_large, duck

CASES = [
    (plans.word_counts, plans.WORD_COUNTS_SQL),
    (plans.inverted_index, plans.INVERTED_INDEX_SQL),
    (plans.inverted_index_blocks, plans.INVERTED_INDEX_BLOCKS_SQL),
    (streams.stream_tokens, plans.STREAM_TOKENS_SQL),
    (streams.token_stream_resume, plans.STREAM_TOKENS_SQL),
    (streams.message_counts, plans.MESSAGE_COUNTS_SQL),
    (streams.batch_top_terms, plans.BATCH_TOP_TERMS_SQL),
    (streams.trending_terms, plans.TRENDING_TERMS_SQL),
    (streams.trending_terms_10s, plans.TRENDING_TERMS_10S_SQL),
    (streams.trending_terms_stream, plans.TRENDING_TERMS_STREAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir).execute(sql).fetchall())


def test_sliding_word_counts(spark, sf001, tmp_path):
    assert_same_large(streams.sliding_word_counts(spark, sf001), duck(sf001),
                      plans.SLIDING_WORD_COUNTS_SQL, str(tmp_path / "out"))


def test_tokens_keep_case_and_punctuation(spark):
    # Made-up feed lines for the test.
    lines = spark.createDataFrame([(0, 1, "Go go  go. "), (0, 2, ""), (0, 3, " \tx")],
                                  "partition int, offset bigint, value string")
    counts = {r.token: r.occurrences for r in ops.word_counts(lines).collect()}
    assert counts == {"Go": 1, "go": 1, "go.": 1, "\tx": 1}
    tokens = [(r.offset, r.position, r.token) for r in ops.line_tokens(lines, ("offset",)).collect()]
    assert sorted(tokens) == [(1, 1, "Go"), (1, 2, "go"), (1, 3, "go."), (3, 1, "\tx")]


def test_token_stream_resumes_without_loss_or_repeats(spark, tmp_path, sf001):
    feed = spark.read.parquet(f"{sf001}/text_feed.parquet")
    src = tmp_path / "feed"
    feed.repartition(5, "partition").write.parquet(str(src / "all"))
    files = sorted(p for p in os.listdir(src / "all") if p.endswith(".parquet"))
    live = src / "live"
    live.mkdir()
    folder = str(tmp_path / "run")
    for i, name in enumerate(files):
        os.link(src / "all" / name, live / name)
        if i in (1, len(files) - 1):
            got = streams.tokens_from(spark, stream_parquet(spark, str(live), feed.schema,
                                                            max_files_per_trigger=1), folder)
    assert_same(got, duck(sf001).execute(plans.STREAM_TOKENS_SQL).fetchall())


def test_trending_restart_keeps_window_state(spark, tmp_path, sf001):
    feed = spark.read.parquet(f"{sf001}/text_feed.parquet")
    src = tmp_path / "feed"
    feed.filter("partition % 2 = 0").write.parquet(str(src / "a"))
    feed.filter("partition % 2 = 1").write.parquet(str(src / "b"))
    live = src / "live"
    live.mkdir()
    folder = str(tmp_path / "run")
    for part in ("a", "b"):
        for name in os.listdir(src / part):
            if name.endswith(".parquet"):
                os.link(src / part / name, live / f"{part}-{name}")
        got = streams.trending_report_from(spark, stream_parquet(spark, str(live), feed.schema), folder)
    assert_same(got, duck(sf001).execute(plans.TRENDING_TERMS_STREAM_SQL).fetchall())


def test_windows_from_panes_across_bucket_edges(spark):
    """Change-point windows equal brute-force window sums, also when the
    buckets are small enough that many windows cross their edges."""
    import random

    rng = random.Random(3)
    rows = [(rng.choice("abc"), 2 * rng.randint(0, 200), rng.randint(1, 5)) for _ in range(300)]
    counts = spark.createDataFrame(rows, "token string, pane bigint, occurrences bigint") \
        .groupBy("pane", "token").agg({"occurrences": "sum"}).withColumnRenamed("sum(occurrences)", "occurrences")
    merged = {(t, p): c for p, t, c in counts.select("pane", "token", "occurrences").collect()}
    length, slide = 20, 2
    want = {}
    for (t, p), c in merged.items():
        for s in range(p - (length - slide), p + 1, slide):
            want[(t, s)] = want.get((t, s), 0) + c
    for bucket in (4, 10, 86400):
        got = {(r.token, int(r.window_start.timestamp())): r.occurrences
               for r in ops.windows_from_panes(counts, length, slide, bucket).collect()}
        assert got == want


def test_index_blocks_join_to_the_whole_index(spark, odd):
    lines = plans.text_lines(spark, odd)
    joined, sizes = {}, []
    for row in sorted(ops.inverted_index_blocks(lines, block_size=3).collect(), key=lambda r: r.block):
        joined.setdefault(row.token, []).extend(row.documents)
        sizes.append(len(row.documents))
    assert joined == {row.token: row.documents for row in ops.inverted_index(lines).collect()}
    assert max(sizes) <= 3 < max(map(len, joined.values()))


def test_every_batch_reports_trending_terms(spark, tmp_path, sf0001):
    """Files in any order of time, and a restart between them: the last report
    of each window equals the ranking over the whole feed."""
    from kestrel.streaming.runner import run_to_end
    feed = spark.read.parquet(f"{sf0001}/text_feed.parquet")
    source, root = str(tmp_path / "feed"), str(tmp_path / "trending")
    for part in range(4):
        feed.filter(f"partition % 2 = {part // 2} AND offset % 2 = {part % 2}").coalesce(1).write.mode("append").parquet(source)
        if part % 2:
            sink = streams.TrendingReports(root)
            lines = streams.unique_lines(stream_parquet(spark, source, feed.schema, max_files_per_trigger=1))
            run_to_end(lines, str(tmp_path / "checkpoint"), sink)
    assert len(os.listdir(tmp_path / "trending" / "reports")) >= 4
    assert_same(sink.latest(spark).select("window_start", "window_end", "rank", "token", "occurrences", "distinct_tokens"),
                duck(sf0001).execute(plans.TRENDING_TERMS_SQL).fetchall())


def test_trending_report_ranks_sliding_windows_once(spark):
    panes = spark.createDataFrame([(0, "a", 2), (2, "b", 1)], "pane long, token string, occurrences long")
    report = ops.trending_report(panes, spark.createDataFrame([(0, 1)], "pane long, messages long"), length=4)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [row_number()") == 2  # sliding windows and intervals
    distinct = {r["window_start"].timestamp(): r["value"] for r in report.filter("report = 'distinct'").collect()}
    assert sorted(distinct.values()) == [1, 1, 2]
