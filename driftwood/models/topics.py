"""Topic models and sentiment classifiers for English tweets."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.models.tuning import grid, tune
from driftwood.operators.metrics import area_under_roc
from driftwood.operators.sampling import hash_split
from driftwood.plans import tweets as TW
from driftwood.runtime import materialize, run_dir
from driftwood.sources.files import write_table
from driftwood.sources.tables import read_table

K_TOPICS, LDA_ITER, N_TERMS = 10, 10, 10
#: The fitted models hold the vocabulary and a weight per topic and term on the
#: driver: about 2.5 GB at this many terms. More are refused, never dropped.
MOST_TERMS = 1 << 24
SPLIT_SEED = 70


def tfidf_pipeline() -> Pipeline:
    """Term counts over the full vocabulary, then ln((N + 1) / (df + 1)) weights."""
    return Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=MOST_TERMS, minDF=1.0),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0),
    ])


def fit_topics(docs: DataFrame, seed: int = 11):
    """Fit TF-IDF and a k-topic LDA model on ``docs``; returns (tfidf model, lda model)."""
    tf = tfidf_pipeline().fit(docs)
    if len(tf.stages[0].vocabulary) >= MOST_TERMS:
        raise ValueError(f"the documents hold {MOST_TERMS} different terms or more; the topic model cannot hold them")
    vec = tf.transform(docs).cache()
    lda = LDA(k=K_TOPICS, maxIter=LDA_ITER, featuresCol="tfidf", seed=seed, optimizer="online",
              subsamplingRate=1.0).fit(vec)
    vec.unpersist()
    return tf, lda


def topic_terms(tf_model, lda_model, n: int = N_TERMS) -> DataFrame:
    """(topic, rank, term, weight) for each topic's ``n`` heaviest terms."""
    vocab = tf_model.stages[0].vocabulary
    spark = SparkSession.getActiveSession()
    topics = lda_model.describeTopics(n)
    rows = topics.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    # the vocabulary is model state held by the fitted CountVectorizer; join it as a table
    vocab_df = spark.createDataFrame(list(enumerate(vocab)), "idx int, term string")
    return (rows.select(F.col("topic").cast("int"), (F.col("pos") + 1).cast("int").alias("rank"),
                        F.col("tw.termIndices").alias("idx"), F.col("tw.termWeights").alias("weight"))
            .join(vocab_df, on="idx", how="inner").select("topic", "rank", "term", "weight"))


def tweet_topics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ten topics of English tweets (LDA on TF-IDF) with their ten heaviest terms."""
    base = out or run_dir(spark, "tweet_topics")
    docs = TW.english_tweets(spark, root).select("tweet_id", "tokens")
    tf, lda = fit_topics(docs)
    tf.write().overwrite().save(f"{base}/tfidf")
    lda.write().overwrite().save(f"{base}/lda")
    return topic_terms(tf, lda)


def valid_mixtures(mix: DataFrame, key: str, col: str = "topicDistribution", tol: float = 1e-6) -> DataFrame:
    """(key, topic, weight) rows of mixtures that are proper distributions.

    A mixture holding NaN, summing to 0, or differing from 1 by more than
    ``tol`` is dropped whole.
    """
    arr = mix.select(key, vector_to_array(F.col(col)).alias("_a"))
    total = F.aggregate("_a", F.lit(0.0), lambda a, x: a + x)
    ok = ~F.exists("_a", lambda x: F.isnan(x)) & (total != 0) & (F.abs(total - F.lit(1.0)) <= F.lit(tol))
    return (arr.filter(ok).select(key, F.posexplode("_a").alias("topic", "weight"))
            .select(key, F.col("topic").cast("int"), "weight"))


def tweet_topic_mixtures(spark: SparkSession, root: str) -> DataFrame:
    """Topic mixture of every English tweet, valid distributions only."""
    docs = TW.english_tweets(spark, root).select("tweet_id", "tokens")
    tf, lda = fit_topics(docs)
    mix = lda.transform(tf.transform(docs))
    return valid_mixtures(mix, "tweet_id")


def tweet_topic_sentiment(spark: SparkSession, root: str, folds: int = 10, out: str | None = None) -> DataFrame:
    """Positive-sentiment classifiers on TF-IDF and on topic mixtures, compared by test AUC.

    TF-IDF and the topic model are fitted on the training tweets only.
    """
    base = out or run_dir(spark, "tweet_topic_sentiment")
    docs = TW.english_tweets(spark, root).select(
        "tweet_id", "tokens", F.when(F.col("sentiment") == 1, 1.0).otherwise(0.0).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}))
    split = hash_split(docs, ["tweet_id"], 0.3, SPLIT_SEED).cache()
    train_docs = split.filter(F.col("split") == "train")
    tf, lda = fit_topics(train_docs)
    tf.write().overwrite().save(f"{base}/tfidf")
    lda.write().overwrite().save(f"{base}/lda")
    featured = lda.transform(tf.transform(split)).cache()
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    rows = []
    for name, col in (("tfidf", "tfidf"), ("topics", "topicDistribution")):
        data = featured.select("tweet_id", F.col(col).alias("features"), "label", "split")
        train = data.filter(F.col("split") == "train").drop("split").cache()
        test = data.filter(F.col("split") == "test").drop("split")
        est = LogisticRegression()
        cv = tune(est, grid(est, maxIter=[10, 15, 20]), evaluator, train, ["tweet_id"], folds, seed=5)
        best_iter = int(cv.bestModel.getOrDefault("maxIter"))
        cv.bestModel.write().overwrite().save(f"{base}/models/{name}")
        pred = cv.bestModel.transform(test)
        auc = area_under_roc(pred) if pred.select("label").distinct().count() > 1 else None
        rows.append((name, auc, best_iter, train.count(), test.count()))
        train.unpersist()
    featured.unpersist()
    split.unpersist()
    comparison = spark.createDataFrame(
        rows, "features string, auc double, best_max_iter int, n_train long, n_test long")
    comparison.coalesce(1).write.parquet(f"{base}/comparison")
    return spark.read.parquet(f"{base}/comparison")


def topic_tables(docs: DataFrame, tf_model, lda_model, key: str = "tweet_id") -> dict[str, DataFrame]:
    """The tables a topic-model viewer needs, as DataFrames.

    * ``topic_term``: (topic, term, weight, term_count), every term of every topic.
    * ``doc_topic``: (key, topic, weight) of valid mixtures.
    * ``doc_length``: (key, length) in tokens.
    """
    vocab = tf_model.stages[0].vocabulary
    frequency = docs.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    topic_term = topic_terms(tf_model, lda_model, max(len(vocab), 1)).drop("rank").join(frequency, "term")
    doc_topic = valid_mixtures(lda_model.transform(tf_model.transform(docs)), key)
    doc_length = docs.select(key, F.size("tokens").alias("length"))
    return {"topic_term": topic_term.select("topic", "term", "weight", "term_count"), "doc_topic": doc_topic,
            "doc_length": doc_length}


def fitted_tweets(spark: SparkSession, root: str) -> tuple[DataFrame, PipelineModel, LDAModel]:
    """English tweets with tokens and score, stored once, and the topic model fitted on them."""
    docs = materialize(TW.english_tweets(spark, root).select("tweet_id", "tokens", "score"))
    return docs, *fit_topics(docs)


def tweet_topic_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the three tables of a topic viewer for English tweets; returns the term weights."""
    base = out or run_dir(spark, "tweet_topic_tables")
    tables = topic_tables(*fitted_tweets(spark, root))
    doc_topic = spark.read.parquet(write_table(tables["doc_topic"], f"{base}/doc_topic"))
    lengths = tables["doc_length"].join(doc_topic.select("tweet_id").distinct(), "tweet_id", "left_semi")
    write_table(lengths, f"{base}/doc_length")
    return spark.read.parquet(write_table(tables["topic_term"], f"{base}/topic_term"))


def tweet_topic_trends(spark: SparkSession, root: str) -> DataFrame:
    """Share of each topic and the mood of its tweets, month by month."""
    docs, tf, lda = fitted_tweets(spark, root)
    written = read_table(spark, root, "tweets").select("tweet_id", "created_at").dropDuplicates(["tweet_id"])
    month = F.trunc(F.to_date(F.to_utc_timestamp("created_at", F.current_timezone())), "month")  # in UTC
    weights = valid_mixtures(lda.transform(tf.transform(docs)), "tweet_id")
    tweets = docs.select("tweet_id", "score").join(written, "tweet_id").withColumn("month", month)
    return (weights.join(tweets, "tweet_id").groupBy("month", "topic")
            .agg(F.count(F.lit(1)).alias("n_tweets"), F.avg("weight").alias("share"),
                 F.try_divide(F.sum(F.col("weight") * F.col("score")), F.sum("weight")).alias("mood")))
