"""Session-level helpers: shared output folders and size-checked lookups."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor must be able to read what a job writes here. When the
    setting is absent and Spark runs in local mode (one machine), a fresh
    folder under the system temp directory is made and registered. On a
    cluster an absent setting is an error: a machine-local folder would not
    be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="driftwood-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def bounded_collect(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small table, refusing when it holds more than ``max_rows``.

    The limit is enforced before anything reaches the driver: one extra row
    is fetched and, if present, the call fails instead of pulling the table.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} holds more than {max_rows} rows; use the join path")
    return rows


def scalar(df: DataFrame, *cols: str):
    """Run a one-row aggregate and return its values (a handful of numbers)."""
    row = df.select(*cols).first()
    return tuple(row) if len(cols) > 1 else row[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and cut its lineage.

    An eager checkpoint runs one job to count rows and another to write
    them, which would recompute the input; persisting first lets the write
    reuse the computed blocks. The persisted copy is released afterwards:
    later reads use the checkpoint files, which survive executor loss.
    """
    shared_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
