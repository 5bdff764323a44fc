"""Model invariants on data with a planted signal."""

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from driftwood.models import topics as TP


def _planted(spark, n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rnd.random(), rnd.random()
        y = 2 * x1 - x2 + rnd.gauss(0, 0.05)
        rows.append((i, x1, x2, y, 1.0 if x1 > x2 else 0.0))
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, y double, c double")
    return VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df)


def _low_rank_ratings(spark, users=60, items=40, seed=4):
    rnd = random.Random(seed)
    u = [rnd.choice([-1, 1]) for _ in range(users)]
    v = [rnd.choice([-1, 1]) for _ in range(items)]
    rows = []
    for i in range(users):
        for j in rnd.sample(range(items), 25):
            rows.append((i - 2**62, 2**40 * j, 3.0 + 1.5 * u[i] * v[j]))  # ids beyond 32 bits
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_topic_mixtures_are_distributions(spark):
    rnd = random.Random(5)
    left = [f"alpha{i}" for i in range(20)]
    right = [f"omega{i}" for i in range(20)]
    rows = [(f"d{i}", rnd.sample(left if i % 2 else right, 8)) for i in range(80)]
    rows.append(("empty", []))
    docs = spark.createDataFrame(rows, "tweet_id string, tokens array<string>")
    tf, lda = TP.fit_topics(docs)
    mix = TP.valid_mixtures(lda.transform(tf.transform(docs)), "tweet_id")
    per = mix.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("k"), F.sum("weight").alias("s")).collect()
    assert per and all(r["k"] == 10 and abs(r["s"] - 1) <= 1e-6 for r in per)
    terms = TP.topic_terms(tf, lda).collect()
    assert len(terms) == 100
    for t in range(10):
        w = [r["weight"] for r in sorted((r for r in terms if r["topic"] == t), key=lambda r: r["rank"])]
        assert all(x > 0 for x in w) and all(a >= b for a, b in zip(w, w[1:])) and sum(w) <= 1 + 1e-9


def test_saved_model_predicts_the_same(spark, tmp_path):
    df = _planted(spark, n=100)
    model = LinearRegression(labelCol="y").fit(df)
    path = str(tmp_path / "lr")
    model.write().overwrite().save(path)
    from pyspark.ml.regression import LinearRegressionModel
    again = LinearRegressionModel.load(path)
    a = [r["prediction"] for r in model.transform(df).orderBy("id").collect()]
    b = [r["prediction"] for r in again.transform(df).orderBy("id").collect()]
    assert a == pytest.approx(b)


def test_topic_tables(spark):
    rows = [(f"d{i}", [f"t{(i + k) % 12}" for k in range(5)]) for i in range(30)]
    docs = spark.createDataFrame(rows, "tweet_id string, tokens array<string>")
    tf, lda = TP.fit_topics(docs)
    t = TP.topic_tables(docs, tf, lda)
    tt = t["topic_term"].groupBy("topic").agg(F.sum("weight").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert len(tt) == 10 and all(abs(r["s"] - 1) < 1e-6 and r["n"] == 12 for r in tt)
    assert t["doc_length"].filter("length = 5").count() == 30
    assert t["topic_term"].filter("topic = 3").agg(F.sum("term_count")).first()[0] == 150


def test_too_many_terms_are_refused_not_dropped(spark, monkeypatch):
    monkeypatch.setattr(TP, "MOST_TERMS", 4)
    docs = spark.createDataFrame([("a", ["b", "c", "d", "e", "f"])], "tweet_id string, tokens array<string>")
    with pytest.raises(ValueError, match="4 different terms"):
        TP.fit_topics(docs)


def test_network_size_for_fraud_layers(spark):
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([0.0] * 203), 0.0), (Vectors.dense([1.0] * 203), 1.0)],
                               ["features", "label"])
    m = MultilayerPerceptronClassifier(layers=[203, 204, 203, 2], maxIter=1, seed=1234).fit(df)
    assert len(m.weights) == 83639


class WatchedRegression(LinearRegression):
    """Notes the number of partitions that every fit passes over."""

    seen: list[int] = []

    def _fit(self, dataset):
        self.seen.append(dataset.rdd.getNumPartitions())
        return super()._fit(dataset)
