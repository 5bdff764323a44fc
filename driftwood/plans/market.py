"""Market volatility jobs: tick ingest, bucket features, feature table, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.operators import market as M
from driftwood.operators.sampling import split_by_group
from driftwood.runtime import materialize, run_dir
from driftwood.sources.files import read_partitioned, write_partitioned
from driftwood.sources.tables import SCHEMAS, read_table

B = M.BUCKET


def _book(spark, root):
    return read_table(spark, root, "order_book")


def _trades(spark, root):
    return read_table(spark, root, "trades")


def market_data_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store book and trade ticks by stock without exact repeats; report per stock.

    The stored tables are partitioned by stock_id, so a later job that
    filters one stock reads only that stock's folder.
    """
    base = out or run_dir(spark, "market_ingest")
    reports = []
    for source, name in (("order_book", "order_book"), ("trades", "trades")):
        raw = read_table(spark, root, name)
        path = f"{base}/{source}"
        write_partitioned(M.dedupe_ticks(raw), path, ["stock_id"], sort_within=["time_id", "seconds_in_bucket"])
        stored = read_partitioned(spark, path, SCHEMAS[name])
        kept = stored.groupBy("stock_id").agg(F.count(F.lit(1)).alias("rows_out"),
                                              F.countDistinct("time_id").alias("buckets"))
        seen = raw.groupBy("stock_id").agg(F.count(F.lit(1)).alias("rows_in"))
        reports.append(seen.join(kept, on="stock_id", how="left")
                       .select(F.lit(source).alias("source"), "stock_id", "rows_in",
                               F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"),
                               F.coalesce("buckets", F.lit(0)).cast("long").alias("buckets")))
    return reports[0].unionByName(reports[1])


def book_row_features(spark: SparkSession, root: str) -> DataFrame:
    """Waps, spreads and depth of every distinct book snapshot."""
    cols = ["wap1", "wap2", "wap3", "wap4"] + M.BOOK_SPREADS
    return M.book_rows(_book(spark, root)).select(*B, "seconds_in_bucket", *cols)


def book_log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Log returns of the four waps between consecutive snapshots."""
    return M.book_returns(_book(spark, root)).select(
        *B, "seconds_in_bucket", *[f"log_return{n}" for n in range(1, 5)])


def book_bucket_features(spark: SparkSession, root: str) -> DataFrame:
    """The 28 whole-bucket book features."""
    return M.book_bucket_features(_book(spark, root)).select(*B, *M.BOOK_FEATURES)


def book_cutoff_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Book return volatility over seconds >= 100, 200, 300, 400 and 500."""
    return M.book_bucket_features(_book(spark, root)).select(*B, *M.BOOK_CUTOFF_FEATURES)


def trade_bucket_features(spark: SparkSession, root: str) -> DataFrame:
    """The 10 whole-bucket trade features."""
    return M.trade_bucket_features(_trades(spark, root)).select(*B, *M.TRADE_FEATURES)


def trade_cutoff_features(spark: SparkSession, root: str) -> DataFrame:
    """Trade volatility, active seconds, size and orders over late seconds."""
    return M.trade_bucket_features(_trades(spark, root)).select(*B, *M.TRADE_CUTOFF_FEATURES)


def trade_tendency_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Size-weighted tendency and above/below-mean and up/down tick counts."""
    return M.trade_bucket_features(_trades(spark, root)).select(*B, *M.TRADE_TICK_FEATURES)


def trade_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Median absolute deviation, mean square and interquartile range per bucket."""
    return M.trade_bucket_features(_trades(spark, root)).select(*B, *M.TRADE_DISPERSION_FEATURES)


def trade_dispersion_approx(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile ranges from bounded-memory percentile estimates."""
    return M.trade_dispersion_approx(_trades(spark, root))


def trade_size_tau(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-root activity features for every bucket to predict."""
    t = M.trade_bucket_features(_trades(spark, root)).select(
        *B, "trade_seconds_in_bucket_count_unique", "trade_order_count_sum",
        "trade_seconds_in_bucket_count_unique_400", "trade_seconds_in_bucket_count_unique_300",
        "trade_seconds_in_bucket_count_unique_200")
    targets = read_table(spark, root, "vol_targets").select(*B)
    return M.size_tau(targets.join(t, on=B, how="left")).select(*B, *M.TAU_FEATURES)


def stock_bucket_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per stock: buckets and rows of each table and gaps among targets."""
    return M.bucket_inventory(_book(spark, root), _trades(spark, root),
                              read_table(spark, root, "vol_targets"))


def volatility_features(spark: SparkSession, root: str) -> DataFrame:
    """The 194-feature table, one row per bucket to predict."""
    return M.volatility_features(_book(spark, root), _trades(spark, root),
                                 read_table(spark, root, "vol_targets"))


def trade_quote_match(spark: SparkSession, root: str) -> DataFrame:
    """Every trade with the quote standing just before it, its effective spread and side."""
    return M.quotes_before_trades(_trades(spark, root), _book(spark, root)).select(
        *B, "seconds_in_bucket", "price", "quote_second", "bid_price1", "ask_price1", "effective_spread", "placed")


def market_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute price bars with standing quotes, ten per bucket."""
    return M.minute_bars(_trades(spark, root), _book(spark, root))


def bucket_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of twelve volatility features per stock and tenth of the time ids."""
    targets = read_table(spark, root, "vol_targets").select(*B).distinct()
    book, trade = M.book_bucket_features(_book(spark, root)), M.trade_bucket_features(_trades(spark, root))
    buckets = targets.join(book, B, "left").join(trade, B, "left").select(*B, *M.GROUP_VOL_COLUMNS)
    return M.feature_drift(materialize(buckets), M.GROUP_VOL_COLUMNS)


def target_stock_split(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's targets split 2:1 into train and test by a keyed hash."""
    t = read_table(spark, root, "vol_targets").select(*B)
    return split_by_group(t, ["stock_id"], B, weights=(2, 1), seed=24).select(*B, "split")


def stock_volatility_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Stocks ranked by mean target, with their mean realized book volatility."""
    targets = read_table(spark, root, "vol_targets")
    per_stock = targets.groupBy("stock_id").agg(F.count(F.lit(1)).alias("n_targets"),
                                                F.avg("target").alias("mean_target"))
    book_vol = (M.book_bucket_features(_book(spark, root)).groupBy("stock_id")
                .agg(F.avg("log_return1_realized_volatility").alias("mean_book_volatility")))
    ranked = per_stock.join(book_vol, on="stock_id", how="left")
    # one row per stock: the ranking window sorts a table of stock count rows
    w = Window.orderBy(F.col("mean_target").desc(), F.col("stock_id").asc())
    return ranked.select("stock_id", "n_targets", "mean_target", "mean_book_volatility",
                         F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- result SQL (DuckDB)

def _div(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) = 0 THEN NULL ELSE ({n}) / ({d}) END"


_BOOK_ROWS = f"""
book AS (SELECT DISTINCT * FROM order_book
), brow AS (
  SELECT stock_id, time_id, seconds_in_bucket,
    {_div('bid_price1 * ask_size1 + ask_price1 * bid_size1', 'ask_size1 + bid_size1')} AS wap1,
    {_div('bid_price2 * ask_size2 + ask_price2 * bid_size2', 'ask_size2 + bid_size2')} AS wap2,
    {_div('bid_price1 * bid_size1 + ask_price1 * ask_size1', 'ask_size1 + bid_size1')} AS wap3,
    {_div('bid_price2 * bid_size2 + ask_price2 * ask_size2', 'ask_size2 + bid_size2')} AS wap4,
    {_div('ask_price1 - bid_price1', '(ask_price1 + bid_price1) / 2')} AS price_spread,
    {_div('ask_price2 - bid_price2', '(ask_price2 + bid_price2) / 2')} AS price_spread2,
    bid_price1 - bid_price2 AS bid_spread, ask_price1 - ask_price2 AS ask_spread,
    abs((bid_price1 - bid_price2) - (ask_price1 - ask_price2)) AS bid_ask_spread,
    ask_size1 + ask_size2 + bid_size1 + bid_size2 AS total_volume,
    abs((ask_size1 + ask_size2) - (bid_size1 + bid_size2)) AS volume_imbalance
  FROM book
), bfeat AS (
  SELECT *, abs(wap1 - wap2) AS wap_balance FROM brow
), bret AS (
  SELECT *,
    {', '.join(f"CASE WHEN wap{n} > 0 THEN ln(wap{n}) END - lag(CASE WHEN wap{n} > 0 THEN ln(wap{n}) END) OVER w AS log_return{n}" for n in range(1, 5))}
  FROM bfeat WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)
)"""

BOOK_ROW_FEATURES_SQL = f"""WITH {_BOOK_ROWS}
SELECT stock_id, time_id, seconds_in_bucket, wap1, wap2, wap3, wap4, wap_balance, price_spread,
       price_spread2, bid_spread, ask_spread, bid_ask_spread, total_volume, volume_imbalance FROM bfeat"""

BOOK_LOG_RETURNS_SQL = f"""WITH {_BOOK_ROWS}
SELECT stock_id, time_id, seconds_in_bucket, log_return1, log_return2, log_return3, log_return4 FROM bret"""

BOOK_BUCKET_FEATURES_SQL = f"""WITH {_BOOK_ROWS}
SELECT stock_id, time_id,
  {', '.join(f"sum(wap{n}) AS wap{n}_sum, stddev_samp(wap{n}) AS wap{n}_std" for n in range(1, 5))},
  {', '.join(f"sqrt(coalesce(sum(log_return{n} * log_return{n}), 0)) AS log_return{n}_realized_volatility" for n in range(1, 5))},
  {', '.join(f"sum({c}) AS {c}_sum, max({c}) AS {c}_max" for c in M.BOOK_SPREADS)}
FROM bret GROUP BY stock_id, time_id"""

BOOK_CUTOFF_VOLATILITY_SQL = f"""WITH {_BOOK_ROWS}
SELECT stock_id, time_id,
  {', '.join(f"sqrt(sum(CASE WHEN seconds_in_bucket >= {c} THEN coalesce(log_return{n} * log_return{n}, 0) END)) AS log_return{n}_realized_volatility_{c}" for c in M.CUTOFFS for n in range(1, 5))}
FROM bret GROUP BY stock_id, time_id"""

_TRADES = """
tr AS (SELECT DISTINCT * FROM trades
), tret AS (
  SELECT *,
    CASE WHEN price > 0 THEN ln(price) END
      - lag(CASE WHEN price > 0 THEN ln(price) END) OVER w AS r,
    lag(price) OVER w AS prev_price,
    price * size AS amount,
    avg(price) OVER (PARTITION BY stock_id, time_id) AS mean_price,
    CAST(price AS DECIMAL(18,9)) * count(price) OVER (PARTITION BY stock_id, time_id)
      - sum(CAST(price AS DECIMAL(18,9))) OVER (PARTITION BY stock_id, time_id) AS from_mean,
    avg(size) OVER (PARTITION BY stock_id, time_id) AS mean_size
  FROM tr WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)
)"""

TRADE_BUCKET_FEATURES_SQL = f"""WITH {_TRADES}
SELECT stock_id, time_id,
  sqrt(coalesce(sum(r * r), 0)) AS trade_log_return_realized_volatility,
  count(DISTINCT seconds_in_bucket) AS trade_seconds_in_bucket_count_unique,
  sum(size) AS trade_size_sum, max(size) AS trade_size_max, min(size) AS trade_size_min,
  sum(order_count) AS trade_order_count_sum, max(order_count) AS trade_order_count_max,
  sum(amount) AS trade_amount_sum, max(amount) AS trade_amount_max, min(amount) AS trade_amount_min
FROM tret GROUP BY stock_id, time_id"""

TRADE_CUTOFF_FEATURES_SQL = f"""WITH {_TRADES}
SELECT stock_id, time_id,
  {', '.join(
      f"sqrt(sum(CASE WHEN seconds_in_bucket >= {c} THEN coalesce(r * r, 0) END)) AS trade_log_return_realized_volatility_{c}, "
      f"CASE WHEN count(CASE WHEN seconds_in_bucket >= {c} THEN 1 END) > 0 THEN count(DISTINCT CASE WHEN seconds_in_bucket >= {c} THEN seconds_in_bucket END) END AS trade_seconds_in_bucket_count_unique_{c}, "
      f"sum(CASE WHEN seconds_in_bucket >= {c} THEN size END) AS trade_size_sum_{c}, "
      f"sum(CASE WHEN seconds_in_bucket >= {c} THEN order_count END) AS trade_order_count_sum_{c}"
      for c in M.CUTOFFS)}
FROM tret GROUP BY stock_id, time_id"""

TRADE_TENDENCY_TICKS_SQL = f"""WITH {_TRADES}
SELECT stock_id, time_id,
  coalesce(sum(CASE WHEN prev_price IS NOT NULL THEN (price - prev_price) / price * 100 * size END), 0) AS trade_tendency,
  count(CASE WHEN from_mean > 0 THEN 1 END) AS trade_f_max,
  count(CASE WHEN from_mean < 0 THEN 1 END) AS trade_f_min,
  count(CASE WHEN price > prev_price THEN 1 END) AS trade_df_max,
  count(CASE WHEN price < prev_price THEN 1 END) AS trade_df_min
FROM tret GROUP BY stock_id, time_id"""

TRADE_DISPERSION_SQL = f"""WITH {_TRADES}
SELECT stock_id, time_id,
  quantile_cont(abs(price - mean_price), 0.5) AS trade_abs_diff_p,
  avg(price * price) AS trade_energy_p,
  quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS trade_inter_quartile_p,
  quantile_cont(abs(size - mean_size), 0.5) AS trade_abs_diff_v,
  avg(CAST(size AS DOUBLE) * size) AS trade_energy_v,
  quantile_cont(size, 0.75) - quantile_cont(size, 0.25) AS trade_inter_quartile_v
FROM tret GROUP BY stock_id, time_id"""

TRADE_SIZE_TAU_SQL = f"""WITH {_TRADES}, f AS (
  SELECT stock_id, time_id,
    count(DISTINCT seconds_in_bucket) AS u,
    count(DISTINCT CASE WHEN seconds_in_bucket >= 400 THEN seconds_in_bucket END) AS u400,
    count(DISTINCT CASE WHEN seconds_in_bucket >= 300 THEN seconds_in_bucket END) AS u300,
    count(DISTINCT CASE WHEN seconds_in_bucket >= 200 THEN seconds_in_bucket END) AS u200,
    sum(order_count) AS o
  FROM tret GROUP BY stock_id, time_id
), j AS (
  SELECT t.stock_id, t.time_id, f.u, nullif(f.u400, 0) AS u400, nullif(f.u300, 0) AS u300,
         nullif(f.u200, 0) AS u200, f.o
  FROM vol_targets t LEFT JOIN f USING (stock_id, time_id)
)
SELECT stock_id, time_id, sqrt(1.0 / u) AS size_tau, sqrt(1.0 / u400) AS size_tau_400,
  sqrt(1.0 / u300) AS size_tau_300, sqrt(1.0 / u200) AS size_tau_200, sqrt(1.0 / o) AS size_tau2,
  sqrt(0.33 / o) AS size_tau2_400, sqrt(0.5 / o) AS size_tau2_300,
  sqrt(0.33 / o) - sqrt(1.0 / o) AS size_tau2_200, sqrt(0.33 / o) - sqrt(1.0 / o) AS size_tau2_d
FROM j"""

STOCK_BUCKET_INVENTORY_SQL = """
WITH b AS (SELECT stock_id, time_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_book) GROUP BY 1, 2),
t AS (SELECT stock_id, time_id, count(*) AS n FROM (SELECT DISTINCT * FROM trades) GROUP BY 1, 2),
g AS (SELECT DISTINCT stock_id, time_id FROM vol_targets),
stocks AS (SELECT stock_id FROM b UNION SELECT stock_id FROM t UNION SELECT stock_id FROM g)
SELECT s.stock_id,
  (SELECT count(*) FROM b WHERE b.stock_id = s.stock_id) AS book_buckets,
  (SELECT count(*) FROM t WHERE t.stock_id = s.stock_id) AS trade_buckets,
  (SELECT count(*) FROM g WHERE g.stock_id = s.stock_id) AS target_buckets,
  (SELECT coalesce(sum(n), 0) FROM b WHERE b.stock_id = s.stock_id)::BIGINT AS book_rows,
  (SELECT coalesce(sum(n), 0) FROM t WHERE t.stock_id = s.stock_id)::BIGINT AS trade_rows,
  (SELECT count(*) FROM g WHERE g.stock_id = s.stock_id
     AND EXISTS (SELECT 1 FROM b WHERE b.stock_id = g.stock_id AND b.time_id = g.time_id)
     AND NOT EXISTS (SELECT 1 FROM t WHERE t.stock_id = g.stock_id AND t.time_id = g.time_id)) AS buckets_without_trades,
  (SELECT count(*) FROM g WHERE g.stock_id = s.stock_id
     AND NOT EXISTS (SELECT 1 FROM b WHERE b.stock_id = g.stock_id AND b.time_id = g.time_id)) AS buckets_without_book
FROM stocks s"""

STOCK_VOLATILITY_RANKING_SQL = f"""WITH {_BOOK_ROWS}, bv AS (
  SELECT stock_id, time_id, sqrt(coalesce(sum(log_return1 * log_return1), 0)) AS v FROM bret GROUP BY 1, 2
), sv AS (SELECT stock_id, avg(v) AS mean_book_volatility FROM bv GROUP BY 1
), st AS (SELECT stock_id, count(*) AS n_targets, avg(target) AS mean_target FROM vol_targets GROUP BY 1)
SELECT st.stock_id, n_targets, mean_target, mean_book_volatility,
  CAST(row_number() OVER (ORDER BY mean_target DESC, st.stock_id) AS INTEGER) AS rank
FROM st LEFT JOIN sv USING (stock_id)"""

MARKET_DATA_INGEST_SQL = """
SELECT 'order_book' AS source, stock_id, count(*) AS rows_in,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_book b WHERE b.stock_id = o.stock_id)) AS rows_out,
  count(DISTINCT time_id) AS buckets
FROM order_book o GROUP BY stock_id
UNION ALL
SELECT 'trades', stock_id, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM trades b WHERE b.stock_id = o.stock_id)),
  count(DISTINCT time_id)
FROM trades o GROUP BY stock_id"""

TRADE_QUOTE_MATCH_SQL = """
WITH t AS (SELECT DISTINCT stock_id, time_id, seconds_in_bucket, price FROM trades),
q AS (SELECT DISTINCT stock_id, time_id, seconds_in_bucket AS quote_second, bid_price1, ask_price1 FROM order_book)
SELECT stock_id, time_id, seconds_in_bucket, price, quote_second, bid_price1, ask_price1,
  CASE WHEN bid_price1 + ask_price1 <> 0
       THEN 2 * abs(price - (bid_price1 + ask_price1) / 2) / ((bid_price1 + ask_price1) / 2) END AS effective_spread,
  CASE WHEN quote_second IS NULL THEN NULL WHEN bid_price1 >= ask_price1 THEN 'crossed' WHEN price >= ask_price1 THEN 'ask'
       WHEN price <= bid_price1 THEN 'bid' ELSE 'inside' END AS placed
FROM t ASOF LEFT JOIN (SELECT stock_id AS stock, time_id AS bucket, * EXCLUDE (stock_id, time_id) FROM q) q
  ON t.stock_id = q.stock AND t.time_id = q.bucket AND t.seconds_in_bucket > q.quote_second"""
BUCKET_FEATURE_DRIFT_SQL = f"""
WITH tiles AS (SELECT time_id, ntile(10) OVER (ORDER BY time_id) AS block FROM (SELECT DISTINCT time_id FROM vol_targets)),
b AS (SELECT DISTINCT stock_id, time_id FROM vol_targets), wide AS (
  SELECT b.stock_id, tiles.block, {", ".join(M.GROUP_VOL_COLUMNS)}
  FROM b JOIN tiles USING (time_id)
  LEFT JOIN ({BOOK_BUCKET_FEATURES_SQL}) USING (stock_id, time_id)
  LEFT JOIN ({BOOK_CUTOFF_VOLATILITY_SQL}) USING (stock_id, time_id)
  LEFT JOIN ({TRADE_BUCKET_FEATURES_SQL}) USING (stock_id, time_id)
  LEFT JOIN ({TRADE_CUTOFF_FEATURES_SQL}) USING (stock_id, time_id)
), long AS ({" UNION ALL ".join(f"SELECT stock_id, block, '{c}' AS feature, {c} AS v FROM wide" for c in M.GROUP_VOL_COLUMNS)}),
s AS (SELECT stock_id, feature, avg(v) AS stock_mean, stddev_samp(v) AS stock_std FROM long GROUP BY ALL)
SELECT stock_id, CAST(block AS INTEGER) AS block, feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       any_value(stock_mean) AS stock_mean, any_value(stock_std) AS stock_std
FROM long JOIN s USING (stock_id, feature) GROUP BY stock_id, block, feature"""

MARKET_MINUTE_BARS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trades), q AS (SELECT DISTINCT stock_id, time_id, seconds_in_bucket AS s, bid_price1, ask_price1 FROM order_book),
grid AS (SELECT stock_id, time_id, CAST(second AS INTEGER) AS second FROM (SELECT stock_id, time_id FROM t UNION SELECT stock_id, time_id FROM q), range(600) r(second)),
standing AS (SELECT g.*, q.bid_price1, q.ask_price1 FROM grid g ASOF LEFT JOIN q
  ON g.stock_id = q.stock_id AND g.time_id = q.time_id AND g.second >= q.s),
quoted AS (SELECT stock_id, time_id, second // 60 AS minute, arg_max(bid_price1, second) AS bid, arg_max(ask_price1, second) AS ask,
  avg(ask_price1 - bid_price1) AS mean_spread FROM standing GROUP BY ALL),
traded AS (SELECT stock_id, time_id, seconds_in_bucket // 60 AS minute, arg_min(price, seconds_in_bucket) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, seconds_in_bucket) AS close, count(*) AS n, sum(size) AS v, sum(price * size) / sum(size) AS vwap FROM t GROUP BY ALL),
bars AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY stock_id, time_id ORDER BY minute) AS p
  FROM quoted LEFT JOIN traded USING (stock_id, time_id, minute))
SELECT stock_id, time_id, CAST(minute AS INTEGER) AS minute, coalesce(open, p) AS open, coalesce(high, p) AS high, coalesce(low, p) AS low,
  coalesce(close, p) AS close, coalesce(n, 0) AS n_trades, coalesce(v, 0)::BIGINT AS volume, vwap, bid, ask, mean_spread FROM bars"""
