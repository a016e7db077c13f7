"""Session helpers: building a local session and locating the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Driver-built model tables are broadcast in batches of about this many bytes.
MODEL_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cairn", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep progress write below it. It must be set by the
    cluster (or by the caller, as tests do); a machine-local default would not
    survive the loss of an executor, so none is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written below the checkpoint root and read again: no earlier step runs
    twice, and Spark knows the table's size when it plans a join."""
    return written_to(df, scratch_path(df.sparkSession, purpose))


def written_to(df: DataFrame, path: str) -> DataFrame:
    """The rows, written at ``path`` and read again; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
