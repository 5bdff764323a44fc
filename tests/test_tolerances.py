"""Approximate and randomized jobs stay within their stated error bounds."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from driftwood.functions.text import content_tokens
from driftwood.operators import corpus, market as M
from driftwood.operators.recommend import valid_rating
from driftwood.plans import market, movies, postings, speech, tweets
from driftwood.sources.tables import read_table
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_trade_quartiles_have_bounded_rank_error(spark, folder):
    root = os.path.join(data_root(), folder)
    approx = {(r["stock_id"], r["time_id"]): r for r in market.trade_dispersion_approx(spark, root).collect()}
    ticks = M.dedupe_ticks(read_table(spark, root, "trades")).groupBy(*M.BUCKET).agg(
        F.sort_array(F.collect_list("price")).alias("p"), F.sort_array(F.collect_list("size")).alias("v")).collect()
    assert len(ticks) == len(approx)
    for r in ticks:
        a = approx[(r["stock_id"], r["time_id"])]
        for vals, col in ((r["p"], "trade_inter_quartile_p"), (r["v"], "trade_inter_quartile_v")):
            n = len(vals)
            lo = [vals[i] for i in range(n) if abs(i - 0.25 * n) <= 0.01 * n + 1]
            hi = [vals[i] for i in range(n) if abs(i - 0.75 * n) <= 0.01 * n + 1]
            got = a[col]
            assert any(abs((h - lq) - got) < 1e-9 for h in hi for lq in lo), (vals, got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters_within_bound(spark, folder):
    root = os.path.join(data_root(), folder)
    got = {r["movie_id"]: r["raters"] for r in movies.movie_raters_approx(spark, root).collect()}
    exact = {r["movie_id"]: r["n"] for r in read_table(spark, root, "ratings").filter(valid_rating())
             .groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - e) <= 0.1 * e + 2 for m, e in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_users_within_bound(spark, folder):
    root = os.path.join(data_root(), folder)
    got = {r["day"]: r["users"] for r in tweets.tweet_daily_users_approx(spark, root).collect()}
    exact = {r["day"]: r["n"] for r in read_table(spark, root, "tweets")
             .groupBy(F.to_date("created_at").alias("day")).agg(F.countDistinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - e) <= 0.05 * e + 2 for d, e in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_words_within_bound(spark, folder):
    root = os.path.join(data_root(), folder)
    got = {r["word"]: r["est_count"] for r in speech.speech_word_heavy_hitters(spark, root).collect()}
    c = corpus.clean_corpus(read_table(spark, root, "speech_texts")).filter(F.col("year") >= 2009)
    exact = Counter(w for r in c.select(content_tokens("clean_text").alias("t")).collect() for w in r["t"])
    total = sum(exact.values())
    assert 0 < len(got) <= 100
    assert all(abs(est - exact[w]) <= 0.001 * total for w, est in got.items())
    c100 = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert all(w in got for w, n in exact.items() if n > c100 + 0.002 * total)


@pytest.mark.parametrize("folder", FOLDERS)
def test_target_split_per_stock(spark, folder):
    root = os.path.join(data_root(), folder)
    s = market.target_stock_split(spark, root)
    per = s.groupBy("stock_id").agg(F.count(F.when(F.col("split") == "train", 1)).alias("tr"),
                                    F.count(F.lit(1)).alias("n")).collect()
    assert all(abs(r["tr"] - 2 * r["n"] / 3) < 1 for r in per)
    assert s.count() == read_table(spark, root, "vol_targets").count()
    again = market.target_stock_split(spark, root)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_posting_split_and_sample(spark, folder):
    root = os.path.join(data_root(), folder)
    split = postings.posting_train_test_split(spark, root).collect()
    n = len(split)
    n_test = sum(1 for r in split if r["split"] == "test")
    assert abs(n_test - 0.3 * n) <= 4 * math.sqrt(0.21 * n)
    valid = postings.validated_postings(spark, root)
    fraud = {r["job_id"] for r in valid.filter("fraudulent = '1'").collect()}
    n0 = valid.filter("fraudulent = '0'").count()
    kept = postings.posting_undersample(spark, root).collect()
    assert fraud <= {r["job_id"] for r in kept}
    k0 = sum(1 for r in kept if r["fraudulent"] == "0")
    assert abs(k0 - 0.06 * n0) <= 4 * math.sqrt(0.0564 * n0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_split_share(spark, folder):
    root = os.path.join(data_root(), folder)
    s = movies.rating_split(spark, root).collect()
    n = len(s)
    n_test = sum(1 for r in s if r["split"] == "test")
    assert abs(n_test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
