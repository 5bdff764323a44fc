"""Per-bucket order-book and trade features.

A bucket is one (stock_id, time_id). Each tick table is shuffled once, on
the bucket key: repeated ticks are dropped by comparing each row's second
with its predecessor's in a window sorted by second, returns
use the same window, and the bucket aggregates reuse its partitioning, so
the plan has one exchange per tick table. A bucket holds at most one row
per second, so per-bucket state (sorts, exact percentiles) is bounded
even when one stock holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.market import (book_row_columns, realized_volatility,
                                        realized_volatility_from, row_key, safe_ln)
from driftwood.operators.ranking import dense_index
from driftwood.runtime import materialize

BUCKET = ["stock_id", "time_id"]
CUTOFFS = (100, 200, 300, 400, 500)
BOOK_SPREADS = ["wap_balance", "price_spread", "price_spread2", "bid_spread", "ask_spread",
                "bid_ask_spread", "total_volume", "volume_imbalance"]


def _bucket_window(df: DataFrame | None = None) -> Window:
    return Window.partitionBy(*BUCKET).orderBy("seconds_in_bucket")


def dedupe_ticks(df: DataFrame) -> DataFrame:
    """Drop repeated ticks inside the bucket-partitioned window.

    Rows equal in (stock_id, time_id, seconds_in_bucket) are copies of one
    tick, so a row is dropped when its second equals the previous row's.
    Comparing only the key keeps column pruning intact: a job that needs
    two columns reads those and the key, not the whole row.
    """
    w = _bucket_window()
    prev = F.lag("seconds_in_bucket").over(w)
    return (df.withColumn("_prev_sec", prev)
            .filter(F.col("_prev_sec").isNull() | (F.col("_prev_sec") != F.col("seconds_in_bucket")))
            .drop("_prev_sec"))


def book_rows(book: DataFrame) -> DataFrame:
    """Distinct book snapshots with waps, spreads and depth."""
    d = dedupe_ticks(book)
    return d.select(*BUCKET, "seconds_in_bucket", *book_row_columns(), *[c for c in book.columns if c not in BUCKET + ["seconds_in_bucket"]])


def book_returns(book: DataFrame) -> DataFrame:
    """Book rows with log_return1..4 of the waps against the previous second."""
    rows = book_rows(book)
    w = _bucket_window(book)
    out = rows
    for n in range(1, 5):
        lw = safe_ln(F.col(f"wap{n}"))
        out = out.withColumn(f"log_return{n}", lw - F.lag(lw).over(w))
    return out


def book_bucket_features(book: DataFrame, cutoffs=CUTOFFS) -> DataFrame:
    """28 whole-bucket features and 4 x len(cutoffs) late-bucket volatilities."""
    r = book_returns(book)
    aggs: list[Column] = []
    for n in range(1, 5):
        aggs += [F.sum(f"wap{n}").alias(f"wap{n}_sum"), F.stddev_samp(f"wap{n}").alias(f"wap{n}_std")]
    for n in range(1, 5):
        aggs.append(realized_volatility(F.col(f"log_return{n}")).alias(f"log_return{n}_realized_volatility"))
    for c in BOOK_SPREADS:
        aggs += [F.sum(c).alias(f"{c}_sum"), F.max(c).alias(f"{c}_max")]
    for cut in cutoffs:
        late = F.col("seconds_in_bucket") >= cut
        for n in range(1, 5):
            aggs.append(realized_volatility_from(F.col(f"log_return{n}"), late)
                        .alias(f"log_return{n}_realized_volatility_{cut}"))
    return r.groupBy(*BUCKET).agg(*aggs)


BOOK_FEATURES = (
    [x for n in range(1, 5) for x in (f"wap{n}_sum", f"wap{n}_std")]
    + [f"log_return{n}_realized_volatility" for n in range(1, 5)]
    + [x for c in BOOK_SPREADS for x in (f"{c}_sum", f"{c}_max")]
)
BOOK_CUTOFF_FEATURES = [f"log_return{n}_realized_volatility_{c}" for c in CUTOFFS for n in range(1, 5)]


def trade_ticks(trades: DataFrame) -> DataFrame:
    """Distinct trades with return, previous price, amount and bucket means."""
    d = dedupe_ticks(trades)
    w = _bucket_window(trades)
    whole = Window.partitionBy(*BUCKET)
    lp = safe_ln(F.col("price"))
    prev_price = F.lag("price").over(w)
    prev_sec = F.lag("seconds_in_bucket").over(w)
    exact = F.col("price").cast("decimal(18,9)")
    return (d.withColumn("log_return", lp - F.lag(lp).over(w))
            .withColumn("prev_price", prev_price)
            .withColumn("new_second", prev_sec.isNull() | (prev_sec != F.col("seconds_in_bucket")))
            .withColumn("amount", F.col("price") * F.col("size").cast("double"))
            .withColumn("mean_price", F.avg("price").over(whole))
            # exact: a rounded mean would put equal prices above or below it
            .withColumn("from_mean", F.signum(exact * F.count("price").over(whole) - F.sum(exact).over(whole)))
            .withColumn("mean_size", F.avg("size").over(whole)))


def trade_bucket_features(trades: DataFrame, cutoffs=CUTOFFS) -> DataFrame:
    """All 41 per-bucket trade features in one aggregation pass."""
    t = trade_ticks(trades)
    sec = F.col("seconds_in_bucket")
    ret = F.col("log_return")
    price, size = F.col("price"), F.col("size").cast("double")
    aggs: list[Column] = [
        realized_volatility(ret).alias("trade_log_return_realized_volatility"),
        F.count(F.when(F.col("new_second"), 1)).cast("long").alias("trade_seconds_in_bucket_count_unique"),
        F.sum("size").alias("trade_size_sum"),
        F.max("size").alias("trade_size_max"),
        F.min("size").alias("trade_size_min"),
        F.sum("order_count").alias("trade_order_count_sum"),
        F.max("order_count").alias("trade_order_count_max"),
        F.sum("amount").alias("trade_amount_sum"),
        F.max("amount").alias("trade_amount_max"),
        F.min("amount").alias("trade_amount_min"),
    ]
    for cut in cutoffs:
        late = sec >= cut
        any_late = F.count(F.when(late, 1)) > 0
        aggs += [
            realized_volatility_from(ret, late).alias(f"trade_log_return_realized_volatility_{cut}"),
            F.when(any_late, F.count(F.when(late & F.col("new_second"), 1))).cast("long")
             .alias(f"trade_seconds_in_bucket_count_unique_{cut}"),
            F.sum(F.when(late, F.col("size"))).alias(f"trade_size_sum_{cut}"),
            F.sum(F.when(late, F.col("order_count"))).alias(f"trade_order_count_sum_{cut}"),
        ]
    step = F.col("prev_price").isNotNull()
    aggs += [
        F.coalesce(F.sum(F.when(step, F.try_divide(price - F.col("prev_price"), price) * F.lit(100.0) * size)),
                   F.lit(0.0)).alias("trade_tendency"),
        F.count(F.when(F.col("from_mean") > 0, 1)).cast("long").alias("trade_f_max"),
        F.count(F.when(F.col("from_mean") < 0, 1)).cast("long").alias("trade_f_min"),
        F.count(F.when(step & (price > F.col("prev_price")), 1)).cast("long").alias("trade_df_max"),
        F.count(F.when(step & (price < F.col("prev_price")), 1)).cast("long").alias("trade_df_min"),
        F.percentile(F.abs(price - F.col("mean_price")), F.lit(0.5)).alias("trade_abs_diff_p"),
        F.avg(price * price).alias("trade_energy_p"),
        (F.percentile(price, F.lit(0.75)) - F.percentile(price, F.lit(0.25))).alias("trade_inter_quartile_p"),
        F.percentile(F.abs(size - F.col("mean_size")), F.lit(0.5)).alias("trade_abs_diff_v"),
        F.avg(size * size).alias("trade_energy_v"),
        (F.percentile(size, F.lit(0.75)) - F.percentile(size, F.lit(0.25))).alias("trade_inter_quartile_v"),
    ]
    return t.groupBy(*BUCKET).agg(*aggs)


TRADE_FEATURES = [
    "trade_log_return_realized_volatility", "trade_seconds_in_bucket_count_unique",
    "trade_size_sum", "trade_size_max", "trade_size_min", "trade_order_count_sum",
    "trade_order_count_max", "trade_amount_sum", "trade_amount_max", "trade_amount_min",
]
TRADE_CUTOFF_FEATURES = [f"{name}_{c}" for c in CUTOFFS for name in (
    "trade_log_return_realized_volatility", "trade_seconds_in_bucket_count_unique",
    "trade_size_sum", "trade_order_count_sum")]
TRADE_TICK_FEATURES = ["trade_tendency", "trade_f_max", "trade_f_min", "trade_df_max", "trade_df_min"]
TRADE_DISPERSION_FEATURES = ["trade_abs_diff_p", "trade_energy_p", "trade_inter_quartile_p",
                             "trade_abs_diff_v", "trade_energy_v", "trade_inter_quartile_v"]


def trade_dispersion_approx(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated interquartile ranges of price and size per bucket (bounded memory)."""
    t = dedupe_ticks(trades)
    qp = F.percentile_approx("price", [0.25, 0.75], accuracy)
    qv = F.percentile_approx(F.col("size").cast("double"), [0.25, 0.75], accuracy)
    return (t.groupBy(*BUCKET).agg(qp.alias("_qp"), qv.alias("_qv"))
            .select(*BUCKET, (F.col("_qp")[1] - F.col("_qp")[0]).alias("trade_inter_quartile_p"),
                    (F.col("_qv")[1] - F.col("_qv")[0]).alias("trade_inter_quartile_v")))


def size_tau(df: DataFrame) -> DataFrame:
    """Nine inverse-root activity features from distinct seconds and order counts."""
    def inv_root(num: float, col: str) -> Column:
        return F.sqrt(F.try_divide(F.lit(num), F.col(col).cast("double")))
    tau2 = inv_root(1.0, "trade_order_count_sum")
    tau2_400 = inv_root(0.33, "trade_order_count_sum")
    return df.select(
        "*",
        inv_root(1.0, "trade_seconds_in_bucket_count_unique").alias("size_tau"),
        inv_root(1.0, "trade_seconds_in_bucket_count_unique_400").alias("size_tau_400"),
        inv_root(1.0, "trade_seconds_in_bucket_count_unique_300").alias("size_tau_300"),
        inv_root(1.0, "trade_seconds_in_bucket_count_unique_200").alias("size_tau_200"),
        tau2.alias("size_tau2"),
        tau2_400.alias("size_tau2_400"),
        inv_root(0.5, "trade_order_count_sum").alias("size_tau2_300"),
        # size_tau2_200 deliberately shares the formula of size_tau2_d, so feature tables stay comparable
        (tau2_400 - tau2).alias("size_tau2_200"),
        (tau2_400 - tau2).alias("size_tau2_d"),
    )


TAU_FEATURES = ["size_tau", "size_tau_400", "size_tau_300", "size_tau_200", "size_tau2",
                "size_tau2_400", "size_tau2_300", "size_tau2_200", "size_tau2_d"]

GROUP_VOL_COLUMNS = [
    "log_return1_realized_volatility", "log_return2_realized_volatility",
    "log_return1_realized_volatility_400", "log_return2_realized_volatility_400",
    "log_return1_realized_volatility_300", "log_return2_realized_volatility_300",
    "log_return1_realized_volatility_200", "log_return2_realized_volatility_200",
    "trade_log_return_realized_volatility", "trade_log_return_realized_volatility_400",
    "trade_log_return_realized_volatility_300", "trade_log_return_realized_volatility_200",
]


def group_stats(df: DataFrame, key: str, suffix: str, cols=GROUP_VOL_COLUMNS,
                within: list[str] | None = None) -> DataFrame:
    """Mean, sample deviation, max and min of ``cols`` per ``key``, joined onto each row.

    A group-by with a join back, not a window, so a large group is
    pre-aggregated map-side instead of landing in one task. ``within``
    (such as a split column) computes the statistics per part separately.
    """
    keys = [key] + (within or [])
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean_{suffix}"), F.stddev_samp(c).alias(f"{c}_std_{suffix}"),
                 F.max(c).alias(f"{c}_max_{suffix}"), F.min(c).alias(f"{c}_min_{suffix}")]
    stats = df.groupBy(*keys).agg(*aggs)
    return df.join(stats, on=keys, how="left")


def volatility_features(book: DataFrame, trades: DataFrame, targets: DataFrame,
                        within: list[str] | None = None) -> DataFrame:
    """One row per target: 48 book, 41 trade, 96 group and 9 activity features."""
    b = book_bucket_features(book)
    t = trade_bucket_features(trades)
    base = (targets.join(b, on=BUCKET, how="left").join(t, on=BUCKET, how="left")
            .withColumn("row_id", row_key(*BUCKET)))
    # the group statistics read this table three times; a reliable checkpoint
    # (one row per target) keeps the tick pipelines from running again
    base = materialize(base)
    base = group_stats(base, "stock_id", "stock", within=within)
    base = group_stats(base, "time_id", "time", within=within)
    return size_tau(base)


def quotes_before_trades(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Every distinct trade with the latest quote of an earlier second of its bucket.

    Trades and quotes of a bucket are sorted together once, trades first
    within a second, and the last quote seen is carried forward: no trade is
    paired with more than one quote.
    """
    quote = F.struct(F.col("seconds_in_bucket").alias("quote_second"), "bid_price1", "ask_price1")
    ticks = (trades.select(*BUCKET, "seconds_in_bucket", "price", F.lit(0).alias("kind"))
             .unionByName(book.select(*BUCKET, "seconds_in_bucket", F.lit(1).alias("kind"), quote.alias("quote")),
                          allowMissingColumns=True))
    order = Window.partitionBy(*BUCKET).orderBy("seconds_in_bucket", "kind")
    repeated = (F.lag("kind").over(order) == 0) & (F.lag("seconds_in_bucket").over(order) == F.col("seconds_in_bucket"))
    last = F.last("quote", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (ticks.withColumn("last_quote", last).withColumn("repeated", F.coalesce(repeated, F.lit(False)))
               .filter((F.col("kind") == 0) & ~F.col("repeated")).select(*BUCKET, "seconds_in_bucket", "price", "last_quote.*"))
    middle = (F.col("bid_price1") + F.col("ask_price1")) / 2
    placed = (F.when(F.col("bid_price1") >= F.col("ask_price1"), "crossed").when(F.col("price") >= F.col("ask_price1"), "ask")
              .when(F.col("price") <= F.col("bid_price1"), "bid").when(F.col("quote_second").isNotNull(), "inside"))
    return matched.select("*", F.try_divide(2 * F.abs(F.col("price") - middle), middle).alias("effective_spread"),
                          placed.alias("placed"))


BARS, BAR_SECONDS = 10, 60


def minute_bars(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Ten one-minute bars for every bucket with trades or quotes, without gaps.

    A quote stands until the bucket's next one; it is cut at full minutes, so
    a minute's mean spread weighs each quote by the seconds that it stood.
    Minutes without trades repeat the last earlier price.
    """
    minute = F.floor(F.col("seconds_in_bucket") / BAR_SECONDS).cast("int").alias("minute")
    volume = F.sum("size").alias("volume")
    traded = dedupe_ticks(trades).groupBy(*BUCKET, minute).agg(
        F.min_by("price", "seconds_in_bucket").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "seconds_in_bucket").alias("close"), F.count(F.lit(1)).alias("n_trades"), volume,
        F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("vwap"))
    start, end = F.col("seconds_in_bucket"), F.col("end")
    until = F.coalesce(F.lead("seconds_in_bucket").over(_bucket_window()), F.lit(BARS * BAR_SECONDS))
    minutes = F.sequence(F.floor(start / BAR_SECONDS).cast("int"), F.floor((end - 1) / BAR_SECONDS).cast("int"))
    stood = F.least(end, (F.col("minute") + 1) * BAR_SECONDS) - F.greatest(start, F.col("minute") * BAR_SECONDS)
    quoted = (dedupe_ticks(book).withColumn("end", until).withColumn("minute", F.explode(minutes))
              .groupBy(*BUCKET, "minute").agg(
                  F.max_by("bid_price1", start).alias("bid"), F.max_by("ask_price1", start).alias("ask"),
                  F.try_divide(F.sum((F.col("ask_price1") - F.col("bid_price1")) * stood), F.sum(stood)).alias("mean_spread")))
    found = traded.join(quoted, [*BUCKET, "minute"], "full")
    grid = found.select(*BUCKET).distinct().withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(BARS - 1))))
    before = Window.partitionBy(*BUCKET).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = (grid.join(found, [*BUCKET, "minute"], "left").fillna(0, subset=["n_trades", "volume"])
            .withColumn("last_price", F.last("close", ignorenulls=True).over(before)))
    prices = [F.coalesce(c, "last_price").alias(c) for c in ("open", "high", "low", "close")]
    return bars.select(*BUCKET, "minute", *prices, "n_trades", "volume", "vwap", "bid", "ask", "mean_spread")


def feature_drift(buckets: DataFrame, features: list[str], blocks: int = 10) -> DataFrame:
    """Count, mean and deviation of each feature per stock and block of time_id, beside those of the whole stock.

    The distinct time_id, in order, are cut into ``blocks`` runs whose sizes
    differ by one at most, larger runs first. The figures of a stock are put
    together from those of its blocks.
    """
    times = dense_index(buckets.select("time_id").distinct(), [F.col("time_id")], out="place")
    small, larger = divmod(times.count(), blocks)
    edge = larger * (small + 1)
    block = F.when(F.col("place") < edge, F.floor(F.col("place") / (small + 1))).otherwise(
        larger + F.floor((F.col("place") - edge) / max(small, 1)))
    numbered = buckets.join(times.select("time_id", (block + 1).cast("int").alias("block")), "time_id")
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    per = (numbered.select("stock_id", "block", values.alias("v")).groupBy("stock_id", "block", "v.feature")
           .agg(F.count("v.value").alias("n"), F.avg("v.value").alias("mean"), F.stddev_samp("v.value").alias("std"),
                F.var_pop("v.value").alias("spread")))
    # at most one row per block in a window
    stock = Window.partitionBy("stock_id", "feature")
    n = F.sum("n").over(stock)
    per = per.withColumn("stock_n", n).withColumn("stock_mean", F.try_divide(F.sum(F.col("n") * F.col("mean")).over(stock), n))
    squares = F.sum(F.col("n") * (F.col("spread") + (F.col("mean") - F.col("stock_mean")) ** 2)).over(stock)
    return per.withColumn("stock_std", F.when(F.col("stock_n") > 1, F.sqrt(squares / (F.col("stock_n") - 1)))).select(
        "stock_id", "block", "feature", "n", "mean", "std", "stock_mean", "stock_std")


def bucket_inventory(book: DataFrame, trades: DataFrame, targets: DataFrame) -> DataFrame:
    """Per stock: buckets and distinct rows in each table, and gaps among targets."""
    bb = dedupe_ticks(book).groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("book_n"))
    tb = dedupe_ticks(trades).groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("trade_n"))
    gb = targets.select(*BUCKET).distinct().withColumn("is_target", F.lit(True))
    allb = bb.join(tb, on=BUCKET, how="full").join(gb, on=BUCKET, how="full")
    tgt = F.coalesce(F.col("is_target"), F.lit(False))
    return allb.groupBy("stock_id").agg(
        F.count("book_n").alias("book_buckets"),
        F.count("trade_n").alias("trade_buckets"),
        F.count(F.when(tgt, 1)).alias("target_buckets"),
        F.coalesce(F.sum("book_n"), F.lit(0)).cast("long").alias("book_rows"),
        F.coalesce(F.sum("trade_n"), F.lit(0)).cast("long").alias("trade_rows"),
        F.count(F.when(tgt & F.col("book_n").isNotNull() & F.col("trade_n").isNull(), 1)).alias("buckets_without_trades"),
        F.count(F.when(tgt & F.col("book_n").isNull(), 1)).alias("buckets_without_book"),
    )
