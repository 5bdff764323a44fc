"""Order-book and trade formulas as Column expressions.

Divisions use ``try_divide`` so a zero size or price gives null instead of
an error under ANSI mode. Logarithms are taken only of positive values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def wap(bid: str, ask: str, bid_size: str, ask_size: str, crossed: bool = False) -> Column:
    """Size-weighted price. The plain form weights each price by the opposite
    side's size; ``crossed=True`` weights each price by its own side's size."""
    if crossed:
        num = F.col(bid) * _d(bid_size) + F.col(ask) * _d(ask_size)
    else:
        num = F.col(bid) * _d(ask_size) + F.col(ask) * _d(bid_size)
    return F.try_divide(num, _d(bid_size) + _d(ask_size))


def relative_spread(bid: str, ask: str) -> Column:
    """(ask - bid) / mid."""
    return F.try_divide(F.col(ask) - F.col(bid), (F.col(ask) + F.col(bid)) / F.lit(2.0))


def book_row_columns() -> list[Column]:
    """The four waps and eight spread and depth columns of one book snapshot."""
    w1 = wap("bid_price1", "ask_price1", "bid_size1", "ask_size1")
    w2 = wap("bid_price2", "ask_price2", "bid_size2", "ask_size2")
    bid_spread = F.col("bid_price1") - F.col("bid_price2")
    ask_spread = F.col("ask_price1") - F.col("ask_price2")
    ask_depth = F.col("ask_size1") + F.col("ask_size2")
    bid_depth = F.col("bid_size1") + F.col("bid_size2")
    return [
        w1.alias("wap1"),
        w2.alias("wap2"),
        wap("bid_price1", "ask_price1", "bid_size1", "ask_size1", crossed=True).alias("wap3"),
        wap("bid_price2", "ask_price2", "bid_size2", "ask_size2", crossed=True).alias("wap4"),
        F.abs(w1 - w2).alias("wap_balance"),
        relative_spread("bid_price1", "ask_price1").alias("price_spread"),
        relative_spread("bid_price2", "ask_price2").alias("price_spread2"),
        bid_spread.alias("bid_spread"),
        ask_spread.alias("ask_spread"),
        F.abs(bid_spread - ask_spread).alias("bid_ask_spread"),
        (ask_depth + bid_depth).alias("total_volume"),
        F.abs(ask_depth - bid_depth).alias("volume_imbalance"),
    ]


def safe_ln(c: Column) -> Column:
    """ln(x) for positive x, else null."""
    return F.when(c > 0, F.log(c))


def realized_volatility(ret: Column) -> Column:
    """sqrt(sum of squared non-null returns); 0 when there are none."""
    return F.sqrt(F.coalesce(F.sum(ret * ret), F.lit(0.0)))


def realized_volatility_from(ret: Column, cond: Column) -> Column:
    """Volatility over rows meeting ``cond``: null if no row does, 0 if none has a return."""
    return F.sqrt(F.sum(F.when(cond, F.coalesce(ret * ret, F.lit(0.0)))))


def row_key(*cols: str) -> Column:
    """'<stock_id>-<time_id>' style key."""
    return F.concat_ws("-", *[F.col(c).cast("string") for c in cols])
