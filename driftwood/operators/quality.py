"""Data-quality operators: missing-value profiles, domain checks, dedupe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _missing(df: DataFrame, c: str, nan: bool) -> Column:
    col = F.col(f"`{c}`")
    miss = col.isNull()
    if nan and isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        miss = miss | F.isnan(col)
    return miss


def missing_profile(df: DataFrame, nan: bool = False, name_col: str = "column_name",
                    value_col: str = "null_fraction") -> DataFrame:
    """One row per column: the fraction of rows that are null (or NaN if ``nan``).

    One aggregate pass computes every column's count at once; the single
    result row is then unpivoted.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(_missing(df, c, nan), 1)).alias(f"_m{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"_m{i}").alias("m")) for i, c in enumerate(cols)])
    return (wide.select("_rows", F.explode(pairs).alias("_p"))
            .select(F.col("_p.name").alias(name_col),
                    F.try_divide(F.col("_p.m").cast("double"), F.col("_rows").cast("double")).alias(value_col)))


def sparse_columns(df: DataFrame, max_missing: float = 0.01) -> DataFrame:
    """Null fraction per column and whether it is strictly above ``max_missing``."""
    return missing_profile(df).withColumn("dropped", F.col("null_fraction") > F.lit(max_missing))


def drop_sparse_columns(df: DataFrame, max_missing: float = 0.01) -> DataFrame:
    """``df`` without the columns whose null fraction exceeds ``max_missing``."""
    drop = [r["column_name"] for r in sparse_columns(df, max_missing).filter("dropped").collect()]
    return df.drop(*drop)


def domain_failure(checks: dict[str, list[str]]) -> Column:
    """Name of the first column whose value is outside its allowed set; null if all pass."""
    expr = None
    for c, allowed in checks.items():
        bad = ~F.coalesce(F.col(c).isin(allowed), F.lit(False))
        expr = F.when(bad, F.lit(c)) if expr is None else expr.when(bad, F.lit(c))
    return expr


def filter_domain(df: DataFrame, checks: dict[str, list[str]]) -> DataFrame:
    """Rows whose every checked column holds an allowed value (null fails)."""
    cond = None
    for c, allowed in checks.items():
        ok = F.coalesce(F.col(c).isin(allowed), F.lit(False))
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null (and no NaN in floating columns) among ``subset``."""
    cols = subset or df.columns
    cond = None
    for c in cols:
        ok = ~_missing(df, c, nan=True)
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def frequency_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, each value's count and its index by descending count (ties by value)."""
    from pyspark.sql import Window
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = (df.select(F.explode(pairs).alias("_p")).select("_p.*")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))
    # a column has few distinct values here (flags), so each window group is small
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("double"))
