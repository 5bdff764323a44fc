"""Exact search against all products, on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.llm import metric_search

SCHEMA = "vec_id long, embedding array<float>, label int, ids string, pivot string"


def expected(rows, top=5):
    whole = {}
    for key, vector in rows:
        if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            steps = [math.floor(256 * x) for x in vector]
            whole[key] = min(whole.get(key, steps), steps)
    out = []
    for q in (k for k in whole if k % 10 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q]
        out += [(q, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    eighths = [-1.0, -0.375, 0.0, 0.125, 0.5]
    centres = [[rng.choice(eighths) * 4 for _ in range(6)] for _ in range(5)]
    near = [[c + rng.choice(eighths) for c in rng.choice(centres)] for _ in range(400)]
    odd = [None, [], [0.5], [None] * 6, [math.nan] + [1.0] * 5, [math.inf] * 6, [0.0] * 6, [9.0] * 9]
    equal = [[0.5, 0.25, 0.5, 0.0, 0.0, 1.0]] * 150
    return [*enumerate(near + odd + equal), (None, near[0]), (10, near[10]), (20, [0.125] * 6)]


@pytest.mark.parametrize("page_rows", [16, 100_000])
def test_equals_all_products(spark, rows, page_rows):
    table = spark.createDataFrame([(*r, 1, "a", "b") for r in rows], SCHEMA).repartition(3)
    got = metric_search.largest_products(table, F.col("vec_id") % 10 == 0, page_rows=page_rows)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_far_pivots_are_not_visited(spark):
    groups = [(i, [100.0 * (i % 4 == g) + (i // 4) / 64 for g in range(4)]) for i in range(400)]
    table = spark.createDataFrame(groups, "vec_id long, embedding array<double>")
    clean = table.select(F.col("vec_id").alias("id"), F.lit(True).alias("asks"), F.col("embedding").alias("vector"))
    pivots = np.eye(4) * 100.0
    pages = metric_search.build_pages(clean, pivots, 50)
    assert metric_search.send_queries(pages, pivots, 5).select("pivot").count() == pages.count()


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 10 == 0
    assert [tuple(r) for r in metric_search.largest_products(table, asks).collect()] == [(0, 1, 1, 98304)]
    assert metric_search.largest_products(table.limit(0), asks).collect() == []
    assert metric_search.largest_products(table.filter("vec_id = 0"), asks).collect() == []
