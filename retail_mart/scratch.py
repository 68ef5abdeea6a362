"""Shared scratch storage accessible to all executors."""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    Prefers `spark.checkpoint.dir`. Falls back to a temporary directory only when none is
    configured and Spark is running locally.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="retail-mart-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
