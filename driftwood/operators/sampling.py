"""Reproducible splits and samples decided by key hashes.

``randomSplit`` and ``sampleBy`` depend on how rows are partitioned, so a
rerun on a resized cluster picks other rows. Here every decision is a
threshold on :func:`driftwood.functions.hashing.unit_hash` of the row's
key and a seed, computed row by row with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.hashing import unit_hash
from driftwood.operators.ranking import rank_within_group


def hash_split(df: DataFrame, keys: list[str], test_fraction: float, seed,
               out: str = "split", labels: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Each row goes to test independently with probability ``test_fraction``."""
    u = unit_hash(seed, *keys)
    return df.withColumn(out, F.when(u < F.lit(test_fraction), labels[1]).otherwise(labels[0]))


def multi_split(df: DataFrame, keys: list[str], weights: list[float], names: list[str], seed,
                out: str = "split") -> DataFrame:
    """Split into several named parts with the given weights."""
    total = float(sum(weights))
    u = unit_hash(seed, *keys)
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn(out, expr)


def undersample(df: DataFrame, label: str, fractions: dict[str, float], keys: list[str], seed) -> DataFrame:
    """Keep each row of class c with probability ``fractions[c]``; drop unlisted classes."""
    u = unit_hash(seed, *keys)
    keep = None
    for value, frac in fractions.items():
        cond = (F.col(label) == F.lit(value)) & (u < F.lit(float(frac)))
        keep = cond if keep is None else keep | cond
    return df.filter(keep if keep is not None else F.lit(False))


def split_by_group(df: DataFrame, group: list[str], keys: list[str], weights=(2, 1), seed=24,
                   out: str = "split", labels: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Split each group's rows in the ratio ``weights`` exactly (up to rounding).

    Rows are ordered inside their group by a key hash; the first
    round(n * w0 / (w0 + w1)) go to the first part. Ranking uses
    :func:`rank_within_group`, so a group of any size stays spread over
    many tasks.
    """
    share = weights[0] / float(sum(weights))
    u = unit_hash(seed, *keys)
    ranked = rank_within_group(df.withColumn("_u", u), group, "_u", out="_rank")
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.join(sizes, on=group, how="inner")
    cut = F.round(F.col("_n") * F.lit(share))
    return (ranked.withColumn(out, F.when(F.col("_rank") <= cut, labels[0]).otherwise(labels[1]))
            .drop("_u", "_rank", "_n"))
