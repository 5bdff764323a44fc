"""Per-batch changelog tables for foreachBatch sinks.

A micro-batch writes its rows to ``<table>/rows/batch=<id>/attempt=<uuid>``
and then a mark of the same name under ``<table>/commits``. A batch replayed
after a failure writes a new attempt. Readers use one marked attempt per
batch, so partial writes are never read, nothing is counted twice, and no
earlier output has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a fresh attempt, then mark it complete."""
    attempt = f"batch={int(batch_id)}/attempt={uuid.uuid4().hex}"
    df.write.parquet(f"{table}/rows/{attempt}")
    df.sparkSession.range(1).write.parquet(f"{table}/commits/{attempt}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a changelog table, one complete attempt per batch; empty before the first."""
    full = f"{schema}, batch long, attempt string"
    try:
        marks = spark.read.schema("id long, batch long, attempt string").parquet(f"{table}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    first = marks.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.schema(full).parquet(f"{table}/rows").join(first, on=["batch", "attempt"], how="left_semi")


def earlier_batches(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """What a table held before a batch, so that a replayed batch sees the same as the first time."""
    return read_batches(spark, table, schema).filter(F.col("batch") < batch_id)


def latest_by_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch (update-mode snapshots)."""
    cols = [c for c in changes.columns if c not in keys + ["batch", "attempt"]]
    last = F.max_by(F.struct(*cols), F.col("batch"))
    return changes.groupBy(*keys).agg(last.alias("_v")).select(*keys, "_v.*")


def run(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

