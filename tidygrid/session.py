"""Session helpers: a sensible session for these jobs, the checkpoint folder,
and cutting lineage."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC so dates never shift, AQE so joins
# and skewed partitions are re-planned from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Workbook decoding receives one whole file per input row; keep Arrow
    # batches short so a batch of large files stays within worker memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tidygrid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_root(spark: SparkSession) -> str:
    d = checkpoint_root(spark)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(it holds checkpoints and streaming state)")
    return d


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root, unique to this run."""
    root = require_checkpoint_root(spark).rstrip("/")
    return f"{root}/tidygrid-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a result that is reused or iterated on.

    With a checkpoint folder this is a reliable checkpoint (survives the loss
    of executors); without one the rows are persisted, and lost blocks are
    recomputed from lineage.
    """
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
