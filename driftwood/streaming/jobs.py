"""The streaming jobs: tweet sentiment, bucket volatility, movie stats, posting checks and fraud scores.

Each ``*_stream`` function starts a query over ``source`` (a folder that
receives Parquet files), with checkpoint and output folders under
``out``. ``available_now=True`` processes what has arrived and stops; a
later call with the same ``out`` resumes from the checkpoint. Each
``read_*`` function returns the current result table.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.text import clean_tweet, split_tokens
from driftwood.models.fraud import FLAG_FEATURES, posting_features
from driftwood.operators import annotate, quality
from driftwood.operators.recommend import valid_rating
from driftwood.plans.postings import FLAG_DOMAIN
from driftwood.sources.models import load_model
from driftwood.sources.tables import SCHEMAS
from driftwood.streaming.changelog import earlier_batches, latest_by_key, read_batches, run, write_batch

LATENESS = "3 days"


def _source(spark: SparkSession, name: str, source: str, max_files: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
            .parquet(source))


def _start(df: DataFrame, out: str, sink, mode: str, available_now: bool):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/checkpoint").foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    q = w.start()
    if available_now:
        run(q)
    return q


# ---------------------------------------------------------------- tweets

HOURLY_SCHEMA = "hour_start timestamp, sentiment int, n long"


def hourly_sentiment_stream(spark: SparkSession, source: str, lexicon: DataFrame, out: str,
                            max_files: int = 1, available_now: bool = True):
    """Tweets per creation hour and sentiment, repeats dropped, lateness bounded to 3 days.

    The stream's state is only the recent tweet ids. Each batch is scored
    and counted by itself, and readers add up the batches.
    """
    t = _source(spark, "tweets", source, max_files).filter(F.col("tweet").isNotNull())
    t = t.withWatermark("created_at", LATENESS).dropDuplicatesWithinWatermark(["tweet_id"])
    words = t.select("tweet_id", "created_at", split_tokens(clean_tweet("tweet")).alias("words"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # scoring reads it twice, and the state must be updated once
        scored = annotate.sentiment_scores(batch, "words", lexicon, "tweet_id")
        counts = (scored.groupBy(F.window("created_at", "1 hour").alias("w"), "sentiment")
                  .agg(F.count(F.lit(1)).alias("n")))
        write_batch(counts.select(F.col("w.start").alias("hour_start"), "sentiment", "n"),
                    f"{out}/hourly_counts", batch_id)
        batch.unpersist()
    return _start(words, out, sink, "append", available_now)


def read_hourly_sentiment(spark: SparkSession, out: str) -> DataFrame:
    counts = read_batches(spark, f"{out}/hourly_counts", HOURLY_SCHEMA)
    return counts.groupBy("hour_start", "sentiment").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- trades

BUCKET_SCHEMA = ("stock_id long, time_id long, n_trades long, "
                 "trade_log_return_realized_volatility double, trade_size_sum long")


def bucket_volatility_stream(spark: SparkSession, source: str, out: str, max_files: int = 1,
                             available_now: bool = True):
    """Per bucket: distinct trades, realized volatility in second order, and size sum.

    The state of a bucket is its set of distinct trades (at most one per
    second, so at most 600), kept by the streaming aggregation; exact
    repeats collapse in the set, and returns are recomputed in second
    order whenever a bucket changes, whatever the arrival order.
    """
    t = _source(spark, "trades", source, max_files)
    agg = t.groupBy("stock_id", "time_id").agg(
        F.collect_set(F.struct("seconds_in_bucket", "price", "size")).alias("ticks"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = F.array_sort(F.col("ticks"))
        lp = F.transform(s, lambda x: F.when(x["price"] > 0, F.log(x["price"])))
        rets = F.transform(F.sequence(F.lit(1), F.greatest(F.size(s) - 1, F.lit(1))),
                           lambda i: F.when(F.size(s) > 1, F.get(lp, i) - F.get(lp, i - 1)))
        sq = F.aggregate(F.filter(rets, lambda r: r.isNotNull()), F.lit(0.0), lambda a, r: a + r * r)
        out_df = batch.select(
            "stock_id", "time_id", F.size("ticks").cast("long").alias("n_trades"),
            F.sqrt(sq).alias("trade_log_return_realized_volatility"),
            F.aggregate("ticks", F.lit(0).cast("long"), lambda a, x: a + x["size"]).alias("trade_size_sum"))
        write_batch(out_df, f"{out}/bucket_changes", batch_id)
    return _start(agg, out, sink, "update", available_now)


def read_bucket_volatility(spark: SparkSession, out: str) -> DataFrame:
    changes = read_batches(spark, f"{out}/bucket_changes", BUCKET_SCHEMA)
    return latest_by_key(changes, ["stock_id", "time_id"]).select(
        "stock_id", "time_id", "n_trades", "trade_log_return_realized_volatility", "trade_size_sum")


# ---------------------------------------------------------------- ratings

PAIR_SCHEMA = "user_id long, movie_id long, rated_at timestamp, rating double"
DELTA_SCHEMA = "movie_id long, d_n long, d_sum double"


def best_ratings(events: DataFrame, name: str) -> DataFrame:
    """The latest, then largest, rating of every (user, movie) pair as a struct."""
    return events.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias(name))


def movie_stats_stream(spark: SparkSession, source: str, out: str, max_files: int = 1,
                       available_now: bool = True):
    """Per-movie counts and means of each pair's latest valid rating, as events arrive.

    Invalid events go to a quarantine table. Each batch is reduced to one
    rating per pair and compared with what the pair table holds. Pairs that
    change are appended there, with the differences they make to their movies'
    counts and sums. The tables are the only memory; the stream keeps no state.
    """
    r = _source(spark, "ratings", source, max_files)
    valid = r.filter(valid_rating()).select("user_id", "movie_id", "rated_at", "rating")

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = earlier_batches(batch.sparkSession, f"{out}/pair_changes", PAIR_SCHEMA, batch_id)
        changed = (best_ratings(batch, "new").join(best_ratings(known, "old"), ["user_id", "movie_id"], "left")
                   .filter(F.col("old").isNull() | (F.col("new") > F.col("old"))).persist())
        write_batch(changed.select("user_id", "movie_id", "new.*"), f"{out}/pair_changes", batch_id)
        more = F.col("new.rating") - F.coalesce("old.rating", F.lit(0.0))
        write_batch(changed.groupBy("movie_id").agg(F.count(F.when(F.col("old").isNull(), 1)).alias("d_n"), F.sum(more).alias("d_sum")),
                    f"{out}/movie_deltas", batch_id)
        changed.unpersist()

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/quarantine", batch_id)

    bad = r.filter(~valid_rating())
    qw = (bad.writeStream.option("checkpointLocation", f"{out}/checkpoint_quarantine").foreachBatch(quarantine))
    qw = qw.trigger(availableNow=True) if available_now else qw.trigger(processingTime="30 seconds")
    q_bad = qw.start()
    q = _start(valid, out, sink, "append", available_now)
    if available_now:
        run(q_bad)
    return q, q_bad


def read_rating_pairs(spark: SparkSession, out: str) -> DataFrame:
    """The current winning rating of every (user, movie) pair seen by the stream."""
    best = best_ratings(read_batches(spark, f"{out}/pair_changes", PAIR_SCHEMA), "best")
    return best.select("user_id", "movie_id", "best.rating", "best.rated_at")


def read_movie_stats(spark: SparkSession, out: str) -> DataFrame:
    d = read_batches(spark, f"{out}/movie_deltas", DELTA_SCHEMA)
    agg = d.groupBy("movie_id").agg(F.sum("d_n").alias("n_ratings"), F.sum("d_sum").alias("_s"))
    return (agg.filter(F.col("n_ratings") > 0)
            .select("movie_id", F.col("n_ratings").cast("long"), (F.col("_s") / F.col("n_ratings")).alias("mean_rating")))


# ---------------------------------------------------------------- postings

VALIDATION_SCHEMA = "job_id long, status string, reason string"


def posting_validation_stream(spark: SparkSession, source: str, out: str, max_files: int = 1,
                              available_now: bool = True):
    """Append valid postings and quarantine invalid ones (with the failing column) as files arrive.

    Repeats are found in the tables written so far, so the stream keeps no state.
    """
    p = _source(spark, "postings", source, max_files).withColumn("reason", quality.domain_failure(FLAG_DOMAIN))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, [f"{out}/postings", f"{out}/quarantine"], batch_id).persist()
        write_batch(fresh.filter(F.col("reason").isNull()).drop("reason"), f"{out}/postings", batch_id)
        write_batch(fresh.filter(F.col("reason").isNotNull()), f"{out}/quarantine", batch_id)
        fresh.unpersist()
    return _start(p, out, sink, "append", available_now)


def unseen(batch: DataFrame, tables: list[str], batch_id: int) -> DataFrame:
    """One row per job_id that earlier batches have not written to ``tables``."""
    for table in tables:
        batch = batch.join(earlier_batches(batch.sparkSession, table, "job_id long", batch_id).select("job_id"), "job_id", "left_anti")
    return batch.dropDuplicates(["job_id"])


def read_posting_validation(spark: SparkSession, out: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["postings"].fields)
    ok = read_batches(spark, f"{out}/postings", schema).select(
        "job_id", F.lit("valid").alias("status"), F.lit(None).cast("string").alias("reason"))
    bad = read_batches(spark, f"{out}/quarantine", schema + ", reason string").select(
        "job_id", F.lit("quarantined").alias("status"), "reason")
    return ok.unionByName(bad)


# ---------------------------------------------------------------- fraud scores

SCORE_SCHEMA = "job_id long, fraud_score double, flagged boolean"
FLAG_INPUTS = {c: FLAG_DOMAIN[c] for c in FLAG_FEATURES}


def fraud_score_stream(spark: SparkSession, source: str, trained: str, out: str, max_files: int = 1,
                       available_now: bool = True):
    """Score postings as they arrive with the best model of the training run at ``trained``.

    The best model has the highest test AUC on that run's leaderboard. The
    score is the margin between its two classes, so flagged postings never
    score below others. The label is unknown on arrival and not read.
    """
    name = spark.read.parquet(f"{trained}/leaderboard").orderBy(F.desc_nulls_last("auc"), "model").first()["model"]
    features, model = load_model(f"{trained}/features"), load_model(f"{trained}/models/{name}")
    p = _source(spark, "postings", source, max_files).drop("fraudulent").withColumn("reason", quality.domain_failure(FLAG_INPUTS))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, [f"{out}/scores", f"{out}/quarantine"], batch_id).persist()
        write_batch(fresh.filter(F.col("reason").isNotNull()), f"{out}/quarantine", batch_id)
        margins = vector_to_array("rawPrediction")
        scored = model.transform(features.transform(posting_features(fresh.filter(F.col("reason").isNull()))))
        write_batch(scored.select("job_id", (margins[1] - margins[0]).alias("fraud_score"), (F.col("prediction") == 1).alias("flagged")),
                    f"{out}/scores", batch_id)
        fresh.unpersist()
    return _start(p, out, sink, "append", available_now)


def read_fraud_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/scores", SCORE_SCHEMA).select("job_id", "fraud_score", "flagged")
