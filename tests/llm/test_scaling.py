"""Operators on inputs that make careless code slow: chains of links, unbroken strings, many matches."""

import base64
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftwood.llm import components, mixing, secrets
from driftwood.llm.matches import match_spans, running_totals
from driftwood.llm.textblocks import blocks


def test_a_rising_chain_is_linked_in_few_passes(spark, monkeypatch):
    passes = []
    stored = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: passes.append(name) or stored(df, name))
    links = spark.range(1000).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 5001L, 5000L"))
    found = components.connected_components(links).groupBy("component").count().collect()
    assert {tuple(r) for r in found} == {(0, 1001), (5000, 2)}
    assert passes.count("steps") < 25
    assert components.connected_components(links.limit(0)).count() == 0


def test_running_totals_over_several_blocks(spark):
    values = [[], [3], list(range(300)), [0] * 129]
    table = spark.createDataFrame([(v,) for v in values], "v array<int>")
    got = [r[0] for r in table.select(running_totals(F.col("v"))).collect()]
    assert got == [[sum(v[:i + 1]) for i in range(len(v))] for v in values]


def test_spans_equal_python_matches(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab 😀") for _ in range(n)) for n in (0, 1, 50, 3000)]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [[tuple(s) for s in r[0]] for r in table.select(match_spans(F.col("t"), "(a+)b", 1)).collect()]
    assert got == [[(m.start(), m.end(), m[1]) for m in re.finditer("(a+)b", t)] for t in texts]


def test_highest_entropy_equals_every_window(spark):
    import math
    rng = random.Random(9)
    letters = "+-/09AZ_azBCDEFGHbcdefghijk"
    texts = ["".join(rng.choice(letters[:k]) for _ in range(n)) for k, n in ((3, 20), (27, 21), (8, 90), (1, 40), (27, 300))]
    table = spark.createDataFrame([(t,) for t in texts], "t string")

    def entropy(window: str) -> float:
        return -sum(window.count(c) / 20 * math.log2(window.count(c) / 20) for c in set(window))

    got = [r[0] for r in table.select(secrets.highest_entropy(F.col("t"))).collect()]
    assert got == pytest.approx([max(entropy(t[i:i + 20]) for i in range(len(t) - 19)) for t in texts])


def test_long_strings_and_many_digests_take_seconds(spark):
    # invented random bytes and digests
    rng = random.Random(1)
    image = base64.b64encode(rng.randbytes(300_000)).decode().rstrip("=")
    digests = " ".join(f"{rng.getrandbits(128):032x}" for _ in range(30_000))
    table = spark.createDataFrame([(1, f"see {image} end"), (2, digests)], "doc_id long, text string").repartition(2)
    start = time.monotonic()
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(table).select(
        "doc_id", F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans")).collect()}
    assert time.monotonic() - start < 60
    assert [tuple(s) for s in got[1]] == [("entropy", 4, 4 + len(image))]
    assert [tuple(s) for s in got[2]] == [("hex", 33 * i, 33 * i + 32) for i in range(30_000)]


def test_high_rates_keep_the_variance_of_a_poisson_count(spark):
    count = mixing.poisson_count(F.lit(30.0), mixing.hashed_unit(1, F.col("id")))
    mean, variance = spark.range(40_000).select(count.alias("c")).agg(F.avg("c"), F.var_samp("c")).first()
    assert mean == pytest.approx(30, rel=0.02) and variance == pytest.approx(30, rel=0.05)


def test_blocks_of_text_stay_small():
    texts = pa.array(["word " * 400] * 2000)
    sizes = [block.column("text").nbytes for block in blocks(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text")]
    assert sum(sizes) >= texts.nbytes - 10_000 and max(sizes) < 600_000
