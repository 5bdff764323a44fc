"""Small inputs that once gave wrong results."""

import pytest
from pyspark.sql import functions as F

from driftwood.operators.market import trade_bucket_features
from driftwood.operators.pages import pages_to_corpus
from driftwood.streaming.changelog import read_batches, write_batch


@pytest.mark.parametrize("price, count", [(0.1, 3), (1.0002, 7)])
def test_equal_prices_are_neither_above_nor_below_their_mean(spark, price, count):
    trades = spark.createDataFrame([(1, 1, s, price, 10, 1) for s in range(count)],
                                   "stock_id long, time_id long, seconds_in_bucket int, price double, size long, order_count long")
    row = trade_bucket_features(trades).select("trade_f_max", "trade_f_min").first()
    assert tuple(row) == (0, 0)


def test_heading_that_ends_in_a_newline_has_no_year(spark):
    html = "<h3>T, 2012{}</h3>body<div class=\"pager\">"
    pages = spark.createDataFrame([("a/x", html.format("\n")), ("a/y", html.format(""))], "url string, html string")
    pages = pages.withColumn("fetched_at", F.current_timestamp())
    links = spark.createDataFrame([("x",), ("y",)], "href string")
    assert [r["url"] for r in pages_to_corpus(pages, links, keep="all").collect()] == ["a/y"]


def test_partial_and_replayed_batches_are_read_once(spark, tmp_path):
    table, schema = str(tmp_path / "changes"), "v long"
    assert read_batches(spark, table, schema).count() == 0
    rows = spark.range(2).select(F.col("id").alias("v"))
    # a write that stopped before its mark
    rows.limit(1).write.parquet(f"{table}/rows/batch=0/attempt=0")
    write_batch(rows, table, 0)
    write_batch(rows, table, 0)
    assert sorted(r["v"] for r in read_batches(spark, table, schema).collect()) == [0, 1]
