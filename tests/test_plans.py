"""Physical plans keep the shapes the jobs are designed for."""

import os
import re

import pytest

from driftwood.plans import market, movies, postings, speech, tweets
from tests.conftest import data_root

JOBS = [
    (market, "book_bucket_features"), (market, "trade_bucket_features"), (market, "book_log_returns"),
    (market, "trade_dispersion"), (market, "stock_bucket_inventory"), (market, "trade_size_tau"),
    (speech, "word_spikes"), (speech, "word_pair_lift"), (speech, "top_word_pairs"),
    (speech, "speech_pages_to_corpus"), (postings, "posting_text_clean"), (postings, "posting_flag_index"),
    (tweets, "tweet_sentiment_scores"), (tweets, "tweet_language"), (movies, "similar_movies"),
    (movies, "item_cf_predictions"), (movies, "genre_rating_summary"), (movies, "movie_genre_vectors"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", old)


@pytest.mark.parametrize("mod,job", JOBS, ids=[j for _, j in JOBS])
def test_no_python_rows_or_cartesian_products(spark, static_plans, mod, job):
    plan = _plan(getattr(mod, job)(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job} plan contains {bad}"


@pytest.mark.parametrize("job", ["book_bucket_features", "trade_bucket_features", "book_log_returns",
                                 "book_cutoff_volatility", "trade_cutoff_features", "trade_dispersion"])
def test_one_exchange_per_tick_table(spark, static_plans, job):
    plan = _plan(getattr(market, job)(spark, os.path.join(data_root(), "sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1, exchanges
    assert exchanges[0].startswith("stock_id") and "time_id" in exchanges[0]


def test_scans_read_only_needed_columns(spark, static_plans):
    df = market.trade_bucket_features(spark, os.path.join(data_root(), "sf0.001")).select(
        "stock_id", "time_id", "trade_size_sum")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schema and "order_count" not in schema[0]
