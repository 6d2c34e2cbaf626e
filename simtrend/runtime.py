"""Session-level helpers: where jobs keep their files, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have before a join stops broadcasting it.
DEFAULT_BROADCAST_ROWS = 200_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="simtrend-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for one job's output; a rerun of the job replaces it."""
    return f"{work_root(spark)}/simtrend/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (stream checkpoints, staged tables)."""
    return f"{work_root(spark)}/simtrend/{name}/run-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    ``max_rows`` defaults to ``DEFAULT_BROADCAST_ROWS``. The check stops
    reading after ``max_rows + 1`` rows. A larger side is returned unchanged,
    so the join falls back to a shuffle join (with AQE skew splitting).
    """
    if max_rows is None:
        max_rows = DEFAULT_BROADCAST_ROWS
    if max_rows > 0 and df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh run folder and read it back.

    Every later use reads the stored table instead of recomputing the plan,
    and the lineage is cut: a lost executor costs a re-read, not a rerun.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    return materialize(df, "checkpoints")
