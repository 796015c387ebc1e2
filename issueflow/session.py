"""Where jobs keep intermediate and output data on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a folder set with ``SparkContext.setCheckpointDir``. A
    machine-local folder would not survive the loss of an executor, so there
    is no such default: the caller must configure one.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder on shared storage")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` where none is set."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.conf.set(CHECKPOINT_DIR_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark)}/issueflow/{purpose}-{uuid.uuid4().hex}"
