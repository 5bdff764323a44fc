"""Bulk casts, feature selection and top-n lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_columns(df: DataFrame, cols: list[str], dtype: str = "double") -> DataFrame:
    """Cast ``cols`` in one projection; values that do not parse become null."""
    wanted = set(cols)
    return df.select(*[(F.expr(f"try_cast(`{c}` AS {dtype})") if c in wanted else F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def select_features(df: DataFrame, exclude: list[str], sort: bool = True) -> tuple[list[str], list[str]]:
    """(string columns, numeric columns) other than ``exclude``, by name when ``sort``."""
    strings = [f.name for f in df.schema.fields if f.name not in exclude and isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in df.schema.fields if f.name not in exclude and isinstance(f.dataType, T.NumericType)]
    return (sorted(strings), sorted(numbers)) if sort else (strings, numbers)


def top_n(df: DataFrame, order: list, n: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows of a total order (a distributed take-ordered), ranked 1..n."""
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    # the window sorts at most n rows
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
