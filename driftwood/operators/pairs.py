"""Pairs of items that share a group, spread over tasks even for huge groups.

Groups up to ``block_size`` items (nearly all of them in practice) gather
their items into one sorted list and emit pairs with two chained
explodes, with no join. Larger groups are never gathered: their items are
hashed into ``ceil(d / block_size)`` blocks and every pair of blocks gets
its own join key (group, i, j), so a task handles at most about
``block_size`` squared pairs whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tag_sizes(df: DataFrame, group: list[str], name: str = "_d") -> DataFrame:
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, on=group, how="inner")


def _blocked_pairs(b: DataFrame, group: list[str], item: str, values: list[str], block_size: int) -> DataFrame:
    nb = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(block_size))).cast("int")
    b = b.withColumn("_nb", nb).withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_nb")).cast("int"))
    left = (b.withColumn("_j", F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)))
            .withColumnRenamed("_blk", "_i"))
    right = (b.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_blk"))))
             .withColumnRenamed("_blk", "_j"))
    lsel = left.select(*group, "_i", "_j", F.col(item).alias("_x"), *[F.col(v).alias(f"_x_{v}") for v in values])
    rsel = right.select(*group, "_i", "_j", F.col(item).alias("_y"), *[F.col(v).alias(f"_y_{v}") for v in values])
    joined = lsel.join(rsel, on=[*group, "_i", "_j"], how="inner")
    joined = joined.filter((F.col("_x") != F.col("_y")) & ((F.col("_i") < F.col("_j")) | (F.col("_x") < F.col("_y"))))
    x_first = F.col("_x") < F.col("_y")
    cols = [*[F.col(g) for g in group],
            F.when(x_first, F.col("_x")).otherwise(F.col("_y")).alias("item_a"),
            F.when(x_first, F.col("_y")).otherwise(F.col("_x")).alias("item_b")]
    for v in values:
        cols.append(F.when(x_first, F.col(f"_x_{v}")).otherwise(F.col(f"_y_{v}")).alias(f"{v}_a"))
        cols.append(F.when(x_first, F.col(f"_y_{v}")).otherwise(F.col(f"_x_{v}")).alias(f"{v}_b"))
    return joined.select(*cols)


def _bag(df: DataFrame, group: list[str], item: str, values: list[str], name: str) -> DataFrame:
    return df.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(item).alias("item"), *[F.col(v) for v in values]))).alias(name))


def within_group_pairs(df: DataFrame, group: list[str], item: str, values: list[str],
                       block_size: int = 512) -> DataFrame:
    """Every unordered pair of distinct items sharing a group, once.

    ``df`` holds one row per (group, item). The result has the group
    columns, ``item_a`` < ``item_b``, and each value column twice, suffixed
    ``_a`` and ``_b`` for the matching item.
    """
    tagged = _tag_sizes(df.select(*group, item, *values), group)
    bag = _bag(tagged.filter(F.col("_d") <= block_size), group, item, values, "_z")
    first = bag.select(*group, "_z", F.posexplode("_z").alias("_p", "_a"))
    rest = F.slice(F.col("_z"), F.col("_p") + 2, F.greatest(F.size("_z") - F.col("_p") - 1, F.lit(0)))
    small = first.select(*group, "_a", F.explode(rest).alias("_b")).select(
        *group, F.col("_a.item").alias("item_a"), F.col("_b.item").alias("item_b"),
        *[x for v in values for x in (F.col(f"_a.{v}").alias(f"{v}_a"), F.col(f"_b.{v}").alias(f"{v}_b"))])
    big = _blocked_pairs(tagged.filter(F.col("_d") > block_size), group, item, values, block_size)
    return small.unionByName(big)


def group_cross(left: DataFrame, right: DataFrame, group: list[str], left_item: str, right_item: str,
                block_size: int = 512) -> DataFrame:
    """All (left row, right row) combinations sharing a group.

    Used when one side asks questions about the other within a group (a
    user's query movies against that user's rated movies). Groups where
    both sides fit in a block are gathered into one list per side and
    crossed in place; larger groups are hashed into a grid of blocks whose
    cells become join keys, so no task holds more than about
    ``block_size`` rows of either side for one key. Column names of the
    two sides must not clash.
    """
    lcols = [c for c in left.columns if c not in group]
    rcols = [c for c in right.columns if c not in group]
    ls = left.groupBy(*group).agg(F.count(F.lit(1)).alias("_dl"))
    rs = right.groupBy(*group).agg(F.count(F.lit(1)).alias("_dr"))
    sizes = ls.join(rs, on=group, how="inner")
    fits = (F.col("_dl") <= block_size) & (F.col("_dr") <= block_size)
    small_keys = sizes.filter(fits).select(*group)
    big_sizes = sizes.filter(~fits).select(
        *group,
        F.greatest(F.lit(1), F.ceil(F.col("_dl") / F.lit(block_size))).cast("int").alias("_nl"),
        F.greatest(F.lit(1), F.ceil(F.col("_dr") / F.lit(block_size))).cast("int").alias("_nr"))
    lbag = left.join(small_keys, on=group, how="left_semi").groupBy(*group).agg(
        F.collect_list(F.struct(*lcols)).alias("_lz"))
    rbag = right.join(small_keys, on=group, how="left_semi").groupBy(*group).agg(
        F.collect_list(F.struct(*rcols)).alias("_rz"))
    small = (lbag.join(rbag, on=group, how="inner")
             .select(*group, "_rz", F.explode("_lz").alias("_l"))
             .select(*group, "_l", F.explode("_rz").alias("_r"))
             .select(*group, *[F.col(f"_l.{c}").alias(c) for c in lcols], *[F.col(f"_r.{c}").alias(c) for c in rcols]))
    lb = (left.join(big_sizes, on=group, how="inner")
          .withColumn("_i", F.pmod(F.xxhash64(F.col(left_item)), F.col("_nl")).cast("int"))
          .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_nr") - 1)))
          .drop("_nl", "_nr"))
    rb = (right.join(big_sizes, on=group, how="inner")
          .withColumn("_j", F.pmod(F.xxhash64(F.col(right_item)), F.col("_nr")).cast("int"))
          .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_nl") - 1)))
          .drop("_nl", "_nr"))
    big = lb.join(rb, on=[*group, "_i", "_j"], how="inner").drop("_i", "_j")
    return small.unionByName(big.select(*group, *lcols, *rcols))
