"""End-to-end model jobs on the smallest tables: columns and stated laws."""

import os

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from driftwood.models import topics, volatility
from driftwood.operators import market as M
from driftwood.operators import recommend as R
from driftwood.plans import market, tweets
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_feature_table_has_194_features(spark, root):
    df = market.volatility_features(spark, root)
    feats = [c for c in df.columns if c not in ("stock_id", "time_id", "target", "row_id")]
    assert len(feats) == 194 and len(set(feats)) == 194
    assert df.count() == spark.read.parquet(f"{root}/vol_targets.parquet").count()
    assert set(M.TAU_FEATURES) <= set(feats)


def test_explanations_name_the_most_similar_liked_movie(spark):
    """Made-up ratings: user 1 likes movies 1 and 2, not 3."""
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 2, 5.0), (1, 3, 1.0), (2, 1, 3.0)], "user_id long, movie_id long, rating double")
    recs = spark.createDataFrame([(1, 1, 9, 5.0), (1, 2, 8, 4.0), (1, 3, 7, 4.0), (2, 1, 9, 1.0)],
                                 "user_id long, rank int, movie_id long, predicted double")
    sims = spark.createDataFrame([(1, 9, 0.97, 20), (2, 9, 0.97, 20), (3, 9, 0.99, 50), (1, 8, 0.96, 30), (2, 8, 0.96, 31),
                                  (1, 7, 0.99, 10), (2, 7, 0.95, 90)], "movie_a long, movie_b long, score double, strength long")
    movies = spark.createDataFrame([(2, "Two ")], "movie_id long, title string")
    got = sorted(map(tuple, R.explained(recs, ratings, sims, movies).collect()))
    assert got == [(1, 1, 9, 1, None, 4.0, 0.97), (1, 2, 8, 2, "Two ", 5.0, 0.96), (1, 3, 7, None, None, None, None),
                   (2, 1, 9, 1, None, 3.0, 0.97)]


def test_topic_laws(spark, root):
    t = topics.tweet_topics(spark, root).collect()
    assert len(t) == 100
    for k in range(10):
        rows = sorted((r for r in t if r["topic"] == k), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert len({r["term"] for r in rows}) == 10
        w = [r["weight"] for r in rows]
        assert all(x > 0 for x in w) and all(a >= b for a, b in zip(w, w[1:])) and sum(w) <= 1 + 1e-9
    mix = topics.tweet_topic_mixtures(spark, root)
    per = mix.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("k"), F.sum("weight").alias("s")).collect()
    assert per and all(r["k"] == 10 and abs(r["s"] - 1) <= 1e-6 for r in per)


def test_topic_viewer_tables_hold_all_terms_and_the_same_tweets(spark, root, tmp_path):
    table = topics.tweet_topic_tables(spark, root, str(tmp_path))
    assert table.columns == ["topic", "term", "weight", "term_count"]
    terms = {(r["term"], r["term_count"]) for r in tweets.tweet_vocabulary_stats(spark, root).collect()}
    for k in range(10):
        own = table.filter(F.col("topic") == k).collect()
        assert {(r["term"], r["term_count"]) for r in own} == terms and len(own) == len(terms)
        assert all(r["weight"] > 0 for r in own) and sum(r["weight"] for r in own) == pytest.approx(1, abs=1e-6)
    shares, lengths = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("doc_topic", "doc_length"))
    assert {r[0] for r in shares.select("tweet_id").collect()} == {r[0] for r in lengths.select("tweet_id").collect()}
    tokens = {r["tweet_id"]: len(r["tokens"]) for r in tweets.tweet_text_clean(spark, root).collect()}
    assert all(tokens[r["tweet_id"]] == r["length"] for r in lengths.collect())


def test_topic_trends_add_up_to_the_months_mood(spark, root):
    got = topics.tweet_topic_trends(spark, root)
    assert got.columns == ["month", "topic", "n_tweets", "share", "mood"]
    english = tweets.english_tweets(spark, root).select("tweet_id", "score")
    written = spark.read.parquet(f"{root}/tweets.parquet").select("tweet_id", "created_at").distinct()
    mean = {r["m"]: (r["n"], r["s"]) for r in english.join(written, "tweet_id").groupBy(
        F.trunc(F.to_date("created_at"), "month").alias("m")).agg(F.count("*").alias("n"), F.avg("score").alias("s")).collect()}
    months = {}
    for r in got.collect():
        months.setdefault(r["month"], []).append(r)
    assert set(months) == set(mean)
    for month, rows in months.items():
        assert len(rows) == 10 and {r["n_tweets"] for r in rows} == {mean[month][0]}
        assert sum(r["share"] for r in rows) == pytest.approx(1, abs=1e-6)
        assert sum(r["share"] * (r["mood"] or 0) for r in rows) == pytest.approx(mean[month][1], abs=1e-5)


def test_volatility_leaderboards(spark, root):
    reg = volatility.volatility_regression(spark, root, models=["linear", "tree"])
    assert reg.columns == ["model", "rmse", "mae", "r2", "best_params", "n_train", "n_test", "n_skipped"]
    assert {r["model"] for r in reg.collect()} == {"linear", "tree"}
    boost = volatility.volatility_weighted_boosting(spark, root, first_trees=4)
    assert boost.columns == ["preset", "rmspe_valid", "rmspe_test", "n_trees"]
    assert all(r["n_trees"] >= 1 for r in boost.collect())


def test_validation_error_alone_ends_the_growth_of_trees(spark):
    label = 1 + 4 * F.col("x") + F.rand(4) / 2
    rows = spark.range(400).withColumn("x", F.rand(3)).withColumn("label", label).withColumn("weight", F.lit(1.0))
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows).coalesce(1).cache()
    train, valid = rows.filter("id % 4 > 0"), rows.filter("id % 4 = 0")
    slow = volatility.boosted_trees(train, valid, dict(stepSize=0.3, maxDepth=1, seed=1), first_trees=30)
    assert slow.getNumTrees > 40
    fast = volatility.boosted_trees(train, valid, dict(stepSize=1.0, maxDepth=5, seed=1), first_trees=30)
    assert fast.getNumTrees < 30


def _rmse(df, col, const=None):
    c = F.lit(const) if const is not None else F.col(col)
    return df.filter(F.col(col).isNotNull()).agg(F.sqrt(F.avg((F.col("rating") - c) ** 2))).first()[0]
