"""Bounded-memory summaries: heavy hitters of a token column.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity``
counters per partition (pandas inside each task, fed Arrow batches). The
per-partition summaries, not the tokens, are shuffled and added up. Every
estimate undercounts by at most T / (capacity + 1), where T is the number
of tokens, and every value whose count exceeds that bound is present.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: dict, capacity: int) -> dict:
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counts.items() if v > cut}


def _summaries(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for pdf in batches:
            vc = pdf["value"].value_counts()
            for k, v in vc.items():
                counts[k] = counts.get(k, 0) + int(v)
            counts = _reduce(counts, capacity)
        yield pd.DataFrame({"value": list(counts.keys()), "count": list(counts.values())},
                           columns=["value", "count"]).astype({"count": "int64"})
    return run


def heavy_hitters(values: DataFrame, col: str, n: int = 100, capacity: int = 1000) -> DataFrame:
    """Up to ``n`` most frequent values of ``col`` with estimated counts."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
    summ = values.select(F.col(col).alias("value")).mapInPandas(_summaries(capacity), schema)
    merged = summ.groupBy("value").agg(F.sum("count").alias("est_count"))
    return merged.orderBy(F.col("est_count").desc(), F.col("value").asc()).limit(n)
