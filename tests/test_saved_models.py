"""Jobs that load saved models: fraud reports on made-up postings and volatility scoring."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from driftwood.models import volatility
from driftwood.sources.tables import POSTING_COLUMNS, SCHEMAS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def postings(spark, tmp_path_factory):
    """Made-up postings: fraudulent ones mostly lack a logo and speak of fees; 400 of 3,000 are fraudulent."""
    rng = random.Random(9)
    words = ["team", "build", "market", "report", "plan", "sales", "code", "care", "drive", "teach"]
    rows = []
    for i in range(3000):
        fake = i % 15 < 2
        text = [rng.choice(words) for _ in range(30)] + (["fee", "upfront"] if fake and rng.random() < 0.9 else [])
        rng.shuffle(text)
        row = dict.fromkeys(POSTING_COLUMNS) | {
            "job_id": i, "title": f"{rng.choice(words)} role", "description": " ".join(text), "fraudulent": str(int(fake)),
            "has_company_logo": str(int(rng.random() < (0.05 if fake else 0.95))), "telecommuting": str(rng.randint(0, 1)),
            "has_questions": str(rng.randint(0, 1))}
        rows.append(tuple(row.values()))
    root = str(tmp_path_factory.mktemp("postings"))
    spark.createDataFrame(rows, SCHEMAS["postings"]).write.parquet(f"{root}/postings.parquet")
    return root


def test_scores_do_not_depend_on_test_targets(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    first = {tuple(r)[:2]: r["prediction"] for r in volatility.volatility_saved_model_scoring(spark, root).collect()}
    assert first and all(math.isfinite(p) for p in first.values())
    tested = spark.createDataFrame(list(first), "stock_id long, time_id long").withColumn("tested", F.lit(True))
    targets = spark.read.parquet(f"{root}/vol_targets.parquet").join(tested, ["stock_id", "time_id"], "left")
    for name in ("order_book", "trades"):
        os.symlink(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    changed = F.when(F.col("tested"), F.col("target") * 100 + 1).otherwise(F.col("target"))
    targets.withColumn("target", changed).drop("tested").write.parquet(str(tmp_path / "vol_targets.parquet"))
    again = volatility.volatility_saved_model_scoring(spark, str(tmp_path))
    assert {tuple(r)[:2]: r["prediction"] for r in again.collect()} == pytest.approx(first)
