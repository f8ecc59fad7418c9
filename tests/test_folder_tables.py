"""Streams read a table alike whether it is one file or a folder of parts."""

import pytest

from kestrel.operators import weblogs as ops
from kestrel.streaming import orders, weblogs, words

TABLES = {"access_lines": weblogs.windowed_code_counts, "order_feed": orders.client_totals,
          "text_feed": words.message_counts}


@pytest.mark.parametrize("table", TABLES)
def test_folder_and_file_give_the_same_rows(spark, sf0001, tmp_path, table):
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    whole, parts = TABLES[table](spark, sf0001), TABLES[table](spark, str(tmp_path))
    assert parts.count() == whole.count() > 0
    assert parts.exceptAll(whole).count() == 0


def test_landed_lines_keep_carriage_returns(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "a\rb"), ("f", 2, " c ")], "source_file string, line_no long, value string")
    lines.selectExpr("*", "timestamp '2026-03-02' AS received_at").write.parquet(str(tmp_path / "access_lines.parquet"))
    landed = weblogs.land_access_logs(spark, str(tmp_path)).collect()
    assert sorted(row["value"] for row in landed) == [" c ", "a\rb"]


def test_sizes_of_18_digits_do_not_overflow(spark):
    sizes = spark.range(20).selectExpr("999999999999999999 AS content_size")
    assert ops.content_size_stats(sizes).first()["avg_size"] == 999999999999999999
