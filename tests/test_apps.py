"""Applications end to end on files: export jobs store and replace their
tables, and property checks of the parsers against plain Python versions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.functions.text import space_tokens
from kestrel.operators import orders as order_ops
from kestrel.plans import behavior, loyalty
from tests.conftest import assert_same, duck


def test_loyal_export_replaces_its_table(spark, tmp_path, sf001):
    raw = str(tmp_path / "log")
    loyalty.user_log(spark, sf001).write.option("header", "true").csv(raw)
    first = loyalty.run_loyal_export(spark, raw, "exports.loyal_log", None, None).count()
    again = loyalty.run_loyal_export(spark, raw, "exports.loyal_log", None, None)
    assert again.count() == first
    assert_same(again, duck(sf001).execute(loyalty.LOYAL_CUSTOMER_EXPORT_SQL).fetchall())


def test_favourite_export_replaces_its_table(spark, sf001):
    behavior.prepared_behavior(spark, sf001).write.mode("overwrite").saveAsTable("prepared_fav")
    first = behavior.run_favourite_export(spark, "prepared_fav", "fav_subset", None, None).count()
    rows = behavior.run_favourite_export(spark, "prepared_fav", "fav_subset", None, None)
    assert rows.count() == first
    assert_same(rows.drop("id"), duck(sf001).execute(behavior.FAVOURITE_ACTIVITY_EXPORT_SQL).fetchall())


TEXT = st.lists(st.sampled_from(list("ab B.\t") + ["\u00e9", "e\u0301"]), max_size=30).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_space_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", space_tokens("value").alias("t")).collect()}
    for i, v in enumerate(lines):
        assert got[i] == [t for t in v.split(" ") if t != ""]


FIELD = st.sampled_from(["1", "-2", "+3", " 4 ", "x", "", "1.5", "2.", "99999999999999999999", "B", "S"])


def python_parse(value):
    """Plain Python statement of the order message rules."""
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 7:
        return None
    f = [x.strip(" ") for x in fields]
    def integer(x, bits):
        if not re.fullmatch(r"[+-]?[0-9]+", x):
            return None
        n = int(x)
        return n if -(1 << (bits - 1)) <= n < (1 << (bits - 1)) else None
    oid, cid, amount = integer(f[1], 64), integer(f[2], 64), integer(f[4], 32)
    if oid is None or cid is None or amount is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", f[5]):
        return None
    return (f[0], oid, cid, f[3], amount, float(f[5]), f[6] == "B")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=0, max_size=9).map(",".join), min_size=1, max_size=10))
def test_order_parser_matches_python(spark, values):
    msgs = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                                 "partition int, offset bigint, value string")
    got = {r.offset: (r.time, r.order_id, r.client_id, r.symbol, r.amount, r.price, r.buy)
           for r in order_ops.parse_orders(msgs).collect()}
    rejected = {r.offset for r in order_ops.rejected_orders(msgs).collect()}
    for i, v in enumerate(values):
        want = python_parse(v)
        if want is None:
            assert i in rejected and i not in got, v
        else:
            assert got[i] == want and i not in rejected, v


def test_command_line_applications(spark, tmp_path, sf0001):
    """The batch applications run from their command-line entry points."""
    from kestrel.plans import keyed, weblogs

    logs = tmp_path / "logs"
    spark.read.parquet(f"{sf0001}/access_lines.parquet").select("value") \
        .write.text(str(logs))
    weblogs.main(["--input", str(logs), "--output", str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report" / "report"))
    assert report.filter("report = 'content_size'").count() == 3

    raw = tmp_path / "raw_log"
    loyalty.user_log(spark, sf0001).write.option("header", "true").csv(str(raw))
    loyalty.main(["--input", str(raw), "--output", str(tmp_path / "sample")])
    assert spark.read.option("header", "true").csv(str(tmp_path / "sample")).columns[0] == "seq"

    keyed.main(["--customers", f"{sf0001}/customer_info.parquet",
                "--shopping", f"{sf0001}/shopping_info.parquet",
                "--target", str(tmp_path / "synced")])
    synced = spark.read.parquet(str(tmp_path / "synced"))
    assert synced.count() == keyed.customer_purchases(spark, sf0001).count()
