"""Session-level helpers: where jobs keep checkpoints and intermediate tables.

Jobs that cut lineage or keep streaming state write under the shared folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; only a local-mode session without it gets a fresh temporary
folder, so that tests and notebooks run without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared work folder, setting a temporary one only in local mode."""
    root = _configured_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job"
        )
    root = tempfile.mkdtemp(prefix="window-uniques-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (it needs the context's folder)."""
    root = checkpoint_root(spark)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(root)


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared work folder, one per call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps need a fixed, re-readable snapshot (for example
    when partition ids or sampled range bounds must not change if a task is
    retried on another executor).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
