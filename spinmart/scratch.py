"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from spinmart.sizes import fits_broadcast
from spinmart.sources.filesystem import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    Only a local session may leave both unset, in which case a temporary directory is used.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spinmart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back, giving downstream plans accurate size statistics."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    df.write.parquet(scratch_path)
    StoragePath(spark, scratch_path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(scratch_path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a usable size estimate for downstream plans.

    A checkpoint is faster but inherits the upstream plan's estimate, so it is used only when that estimate
    is within the broadcast threshold.
    """
    return checkpoint(df) if fits_broadcast(df) else write_scratch(df)
