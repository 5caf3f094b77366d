"""Session-level helpers: lineage cutting and deterministic partitioning."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and make it the context's checkpoint dir.

    The cluster names its shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only when it is unset (a local session, a test) does the
    library fall back to ``<spark.sql.warehouse.dir>/_checkpoints``, which is the
    session's own storage root rather than a machine-local temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative work (cross-validation) and before overwriting a
    table that the plan itself reads.  A lost executor then recomputes from the
    checkpoint files, not from the raw listings.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
