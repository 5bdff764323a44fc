"""Operators that split large groups must agree with brute force."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.operators import pairs, recommend, sampling, sketches


def _grouped_rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    # one group far larger than the block size, plus many small groups
    for item in range(60):
        rows.append((0, f"w{item:02d}", rnd.randint(1, 5)))
    for g in range(1, 20):
        for item in rnd.sample(range(60), rnd.randint(0, 6)):
            rows.append((g, f"w{item:02d}", rnd.randint(1, 5)))
    return rows


@pytest.mark.parametrize("block", [2, 7, 512])
def test_within_group_pairs_equals_brute_force(spark, block):
    rows = _grouped_rows()
    df = spark.createDataFrame(rows, "g long, item string, n long")
    got = Counter((r["g"], r["item_a"], r["item_b"], r["n_a"], r["n_b"])
                  for r in pairs.within_group_pairs(df, ["g"], "item", ["n"], block_size=block).collect())
    want = Counter()
    by = {}
    for g, item, n in rows:
        by.setdefault(g, []).append((item, n))
    for g, items in by.items():
        for (a, na), (b, nb) in itertools.combinations(sorted(items), 2):
            want[(g, a, b, na, nb)] += 1
    assert got == want


@pytest.mark.parametrize("block", [3, 512])
def test_group_cross_equals_brute_force(spark, block):
    rows = _grouped_rows(5)
    left = spark.createDataFrame([(g, i) for g, i, _ in rows], "g long, li string")
    right = spark.createDataFrame([(g, i, n) for g, i, n in rows], "g long, ri string, rn long")
    got = Counter(tuple(r) for r in pairs.group_cross(left, right, ["g"], "li", "ri", block)
                  .select("g", "li", "ri", "rn").collect())
    want = Counter((g, a, b, n) for g, a, _ in rows for g2, b, n in rows if g == g2)
    assert got == want


def test_split_by_group_exact_shares(spark):
    rows = [(s, t) for s in range(4) for t in range(1 + s * 37)]
    df = spark.createDataFrame(rows, "stock_id long, time_id long")
    out = sampling.split_by_group(df, ["stock_id"], ["stock_id", "time_id"], (2, 1), 24)
    for r in out.groupBy("stock_id").agg(F.count(F.when(F.col("split") == "train", 1)).alias("tr"),
                                         F.count(F.lit(1)).alias("n")).collect():
        assert abs(r["tr"] - 2 * r["n"] / 3) < 1
    again = sampling.split_by_group(df.repartition(3), ["stock_id"], ["stock_id", "time_id"], (2, 1), 24)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_hash_split_is_stable_under_repartitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = sampling.hash_split(df, ["k"], 0.3, 1).collect()
    b = sampling.hash_split(df.repartition(5), ["k"], 0.3, 1).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n_test = sum(1 for r in a if r["split"] == "test")
    assert abs(n_test - 600) <= 4 * (0.21 * 2000) ** 0.5


def test_heavy_hitters_error_bound(spark):
    rnd = random.Random(4)
    words = [f"w{int(rnd.paretovariate(1.1))}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r["value"]: r["est_count"] for r in sketches.heavy_hitters(df, "word", 20, capacity=50).collect()}
    exact = Counter(words)
    total = len(words)
    for w, est in got.items():
        assert exact[w] - total / 51 <= est <= exact[w]
    c20 = sorted(exact.values(), reverse=True)[19]
    for w, c in exact.items():
        if c > c20 + 2 * total / 51:
            assert w in got


def test_latest_rating_wins(spark):
    ev = spark.createDataFrame(
        [(1, 1, 3.0, "2020-01-01"), (1, 1, 4.0, "2021-01-01"), (1, 1, 2.0, "2021-01-01"),
         (1, 2, float("nan"), "2022-01-01"), (1, 2, 5.5, "2022-01-01"), (1, 2, 1.0, "2019-01-01"),
         (2, 1, None, "2020-01-01")],
        "user_id long, movie_id long, rating double, rated_at string").withColumn("rated_at", F.to_timestamp("rated_at"))
    got = {(r["user_id"], r["movie_id"]): r["rating"] for r in recommend.latest_ratings(ev).collect()}
    assert got == {(1, 1): 4.0, (1, 2): 1.0}


@pytest.mark.parametrize("block", [1, 3, 256])
def test_sentence_pairs_equal_brute_force(spark, block):
    from driftwood.operators import corpus
    rnd = random.Random(9)
    vocab = [f"w{i}" for i in range(30)]
    texts = []
    for f in range(6):
        sents = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 40 if f else 200))) for _ in range(5)]
        texts.append((f"f{f}.txt", ". ".join(sents)))
    df = spark.createDataFrame(texts, "path string, content string")
    bags = corpus.sentence_bags(corpus.sentences(df))
    got = {(r["left"], r["right"]): r["pair_count"] for r in corpus.pair_counts(bags, -1, block).collect()}
    want = Counter()
    for _, content in texts:
        for sent in content.split("."):
            c = Counter(t for t in sent.split(" ") if t)
            for a, b in itertools.combinations(sorted(c), 2):
                want[(a, b)] += c[a] * c[b]
    assert got == dict(want)


def test_rating_upsert_is_idempotent(spark):
    ev = spark.createDataFrame(
        [(1, 1, 3.0, "2020-01-01"), (1, 2, 4.0, "2020-01-01")],
        "user_id long, movie_id long, rating double, rated_at string").withColumn("rated_at", F.to_timestamp("rated_at"))
    later = spark.createDataFrame(
        [(1, 1, 5.0, "2021-01-01"), (1, 2, 1.0, "2019-01-01"), (2, 1, 2.0, "2020-06-01")],
        "user_id long, movie_id long, rating double, rated_at string").withColumn("rated_at", F.to_timestamp("rated_at"))
    v1 = recommend.upsert_ratings(None, ev)
    v2 = recommend.upsert_ratings(v1, later)
    v3 = recommend.upsert_ratings(v2, later)
    got = sorted((r["user_id"], r["movie_id"], r["rating"]) for r in v3.collect())
    assert got == [(1, 1, 5.0), (1, 2, 4.0), (2, 1, 2.0)]


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from driftwood.operators import corpus, market
    from driftwood.sources.tables import read_table

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    texts = read_table(spark, sf01, "speech_texts")
    a = corpus.pair_counts(corpus.sentence_bags(corpus.sentences(texts.repartition(1))))
    b = corpus.pair_counts(corpus.sentence_bags(corpus.sentences(texts.repartition(7))))
    assert rows(a) == rows(b)
    trades = read_table(spark, sf01, "trades")
    f1 = market.trade_bucket_features(trades.repartition(1)).select("stock_id", "time_id", "trade_size_sum",
                                                                   "trade_seconds_in_bucket_count_unique")
    f2 = market.trade_bucket_features(trades.repartition(5, "price")).select(
        "stock_id", "time_id", "trade_size_sum", "trade_seconds_in_bucket_count_unique")
    assert rows(f1) == rows(f2)
    ratings = read_table(spark, sf01, "ratings")
    s1 = recommend.item_similarity(recommend.latest_ratings(ratings.repartition(2))).select("movie_a", "movie_b", "strength")
    s2 = recommend.item_similarity(recommend.latest_ratings(ratings.repartition(9))).select("movie_a", "movie_b", "strength")
    assert rows(s1) == rows(s2)


def test_tasks_of_item_similarity_grow_with_the_pairs(spark, monkeypatch):
    ratings = spark.range(400).select((F.col("id") % 20).alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("rating"))
    monkeypatch.setattr(recommend, "PAIRS_PER_TASK", 100)
    got = recommend.item_similarity(ratings)
    assert got.rdd.getNumPartitions() == 20 * 190 // 100 + 1
    assert got.count() == 20 * 190


def test_item_similarity_sends_ratings_but_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PAIRS_PER_TASK", 100)
    ratings = spark.range(400).select((F.col("id") % 20).alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("rating"))
    plan = recommend.item_similarity(ratings)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cell" in plan
    assert not any(f"hashpartitioning({name}" in plan for name in ("item_a", "movie_a"))


def test_neighbour_predictions_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommend, "STRIPS", 5)
    rng = random.Random(3)
    rated = {(u, m): rng.choice([0.0, 1.0, 2.5, 4.0, 5.0]) for u in range(12) for m in rng.sample(range(15), 9)}
    asked = [(u, m) for u in range(13) for m in range(16)]

    def score(a, b):
        both = [(rated[u, a], rated[u, b]) for u in range(12) if (u, a) in rated and (u, b) in rated]
        size = math.sqrt(sum(x * x for x, _ in both)) * math.sqrt(sum(y * y for _, y in both))
        return sum(x * y for x, y in both) / size if size else 0.0

    def expected(u, m):
        near = sorted((-score(m, n), n) for (v, n) in rated if v == u and n != m and score(m, n) > 0)[:3]
        return sum(-s * rated[u, n] for s, n in near) / sum(-s for s, _ in near) if near else None

    ratings = spark.createDataFrame([(u, m, r) for (u, m), r in rated.items()], "user_id long, movie_id long, rating double")
    got = recommend.predict_item_cf(spark.createDataFrame(asked, "user_id long, movie_id long"), ratings, 3).collect()
    assert {(r["user_id"], r["movie_id"]) for r in got} == set(asked) and len(got) == len(asked)
    for r in got:
        assert r["prediction"] == pytest.approx(expected(r["user_id"], r["movie_id"])), r


def test_neighbour_predictions_send_no_pairs(spark):
    ratings = spark.range(400).select((F.col("id") % 20).alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("rating"))
    plan = recommend.predict_item_cf_rated(ratings)._jdf.queryExecution().executedPlan().toString()
    keys = {k.split("#")[0] for found in re.findall(r"hashpartitioning\(([^)]*)\)", plan) for k in found.split(", ") if "#" in k}
    assert keys == {"user_id", "movie_id", "strip"}
