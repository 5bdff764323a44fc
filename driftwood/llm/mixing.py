"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean
is its source's target repetition rate. The draw inverts the distribution
at a number hashed from the document's key, so it never depends on
partitioning, and a retried task repeats it exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.storage import stored

#: Rates above this are drawn as the sum of several Poisson counts with equal
#: means below it, which again is a Poisson count.
LARGEST_DRAW = 8.0


def hashed_unit(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) fixed by the keys and the seed; null keys count as a value."""
    parts = [F.coalesce(k.cast("string"), F.lit("\0")) for k in keys]
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(1 << 53))


def poisson_count(rate: Column, unit: Column) -> Column:
    """A Poisson count of mean ``rate`` fixed by ``unit``: 0 for a null or non-positive rate.

    It is the distribution's quantile of ``unit``, or above the largest rate
    of one draw the sum of quantiles of numbers hashed from ``unit``.
    """
    rate = F.greatest(F.coalesce(rate, F.lit(0.0)), F.lit(0.0))
    draws = F.greatest(F.ceil(rate / LARGEST_DRAW), F.lit(1)).cast("int")
    # beyond this many events the remaining mass is below the resolution of unit
    last = math.ceil(LARGEST_DRAW + 12 * math.sqrt(LARGEST_DRAW) + 12)

    def quantile(given: Column) -> Column:
        mean, at = given["mean"], given["unit"]
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("cdf"), F.lit(0).alias("k"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(last)), start,
            lambda s, i: F.when(at < s["cdf"], s).otherwise(F.struct(
                (s["p"] * mean / i).alias("p"), (s["cdf"] + s["p"] * mean / i).alias("cdf"), i.alias("k"))),
            lambda s: s["k"])

    given = F.transform(F.sequence(F.lit(1), draws), lambda i: F.struct(
        (rate / draws).alias("mean"), F.when(i == 1, unit).otherwise(hashed_unit(3, unit, i)).alias("unit")))
    return F.aggregate(F.transform(given, quantile), F.lit(0), lambda total, count: total + count)


def source_rates(docs: DataFrame, source: str, text: str, weights: dict[str, float] | None = None,
                 temperature: float = 0.5) -> DataFrame:
    """Target repetition rate per source: (mix_source, mix_rate).

    A source's size is its number of characters. With ``weights`` a source's
    share of the mixed characters becomes its weight over the sum of weights
    (sources without a weight get none); otherwise shares are proportional to
    size to the power ``temperature``, which lifts small sources. The mixture
    is as large as the corpus. Null is a source of its own.
    """
    sizes = (docs.groupBy(F.col(source).alias("mix_source"))
             .agg(F.sum(F.coalesce(F.length(text), F.lit(0))).cast("double").alias("chars")))
    if weights is None:
        goal = F.pow("chars", F.lit(temperature))
    else:
        goal = F.lit(0.0)
        for name, weight in weights.items():
            goal = F.when(F.col("mix_source") == name, F.lit(float(weight))).otherwise(goal)
    sizes = sizes.withColumn("goal", F.when(F.col("chars") > 0, goal).otherwise(F.lit(0.0)))
    sizes = stored(sizes, "source-sizes")
    chars, goals = sizes.agg(F.sum("chars"), F.sum("goal")).first()
    rate = F.when(F.col("chars") > 0, F.col("goal") * F.lit((chars or 0.0) / (goals or 1.0)) / F.col("chars"))
    return sizes.select("mix_source", F.coalesce(rate, F.lit(1.0)).alias("mix_rate"))


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text",
                weights: dict[str, float] | None = None, temperature: float = 0.5, seed: int = 17) -> DataFrame:
    """Documents repeated to their source's target rate, in a globally shuffled order.

    Returns the columns of ``docs`` unchanged, whatever their names, one row
    per repeat. Rows with equal key and text draw the same count. A source
    whose texts are all empty keeps rate 1. An empty table stays empty.

    The order is random over the whole result: each repeat goes to a hashed
    partition and is sorted there by another hash of the same key, so a hot
    source spreads evenly.
    """
    rates = source_rates(docs, source, text, weights, temperature)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    doc_key, doc_text = F.col("row")[key], F.col("row")[text]
    joined = row.join(rates, F.col("row")[source].eqNullSafe(F.col("mix_source")), "left")
    count = poisson_count(F.col("mix_rate"), hashed_unit(seed, doc_key, F.xxhash64(doc_text)))
    repeats = (joined.withColumn("count", count).filter("count > 0")
               .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count")))))
    place = F.xxhash64(F.lit(seed + 1), doc_key, F.col("copy"), F.xxhash64(doc_text))
    shuffled = (repeats.select("row", place.alias("place"))
                .repartition(F.col("place")).sortWithinPartitions(F.xxhash64(F.lit(seed), "place")))
    return shuffled.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table mixed so that small sources are lifted towards large ones."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
