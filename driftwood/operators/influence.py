"""Influence of accounts by who mentions them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.runtime import materialize, scalar

DAMPING = 0.85

#: Steps end when none adds more than this to an account, whose own part is 1.
SMALLEST_STEP = 1e-5


def mentioned_names() -> Column:
    """The names behind '@' in a tweet, each once, in lower case; other letters end a name."""
    names = F.regexp_extract_all("tweet", F.lit("@([A-Za-z0-9_]+)"), F.lit(1))
    return F.array_distinct(F.transform(names, F.lower))


def mentions(tweets: DataFrame) -> DataFrame:
    """(source, account, n): tweets by ``source`` that mention ``account``, without oneself."""
    return (tweets.select(F.lower("user_name").alias("source"), F.explode(mentioned_names()).alias("account"))
            .filter("source <> account").groupBy("source", "account").agg(F.count(F.lit(1)).alias("n")))


def mention_influence(tweets: DataFrame) -> DataFrame:
    """(account, mentioned_by, influence) of every account that writes or is mentioned; influences sum to 1.

    An account passes 85% of its influence on to those it mentions, in
    proportion to its tweets; what is left, and all of those who mention
    nobody, goes to everyone alike. That common part scales all influences
    alike, so it is set to 1, influence is followed along the mentions step by
    step until it has faded, and the sums are scaled at the end.
    """
    tweets = materialize(tweets.select("tweet_id", "user_name", "tweet").dropDuplicates(["tweet_id"]))
    links = materialize(mentions(tweets))
    sent = links.groupBy("source").agg(F.sum("n").alias("all"))
    shares = materialize(links.join(sent, "source").select("source", "account", (DAMPING * F.col("n") / F.col("all")).alias("share")))
    accounts = materialize(tweets.select(F.lower("user_name").alias("account"))
                           .union(tweets.select(F.explode(mentioned_names()))).distinct())
    step = accounts.withColumn("part", F.lit(1.0))
    total = step
    while True:
        step = materialize(step.withColumnRenamed("account", "source").join(shares, "source")
                           .groupBy("account").agg(F.sum(F.col("part") * F.col("share")).alias("part")))
        largest = scalar(step, F.max("part"))
        total = materialize(total.union(step).groupBy("account").agg(F.sum("part").alias("part")))
        if largest is None or largest < SMALLEST_STEP:
            break
    by = links.groupBy("account").agg(F.count(F.lit(1)).alias("mentioned_by"))
    everything = scalar(total, F.sum("part"))
    return total.join(by, "account", "left").select(
        "account", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"), (F.col("part") / F.lit(everything)).alias("influence"))
