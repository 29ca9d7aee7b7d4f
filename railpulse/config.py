"""Session settings shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Hopping windows of the line-delay table: one hour long, a new one every 15 minutes,
# rows accepted until 30 minutes after a window ends, windows kept for one day.
WINDOW_SIZE = "1 hour"
WINDOW_ADVANCE = "15 minutes"
GRACE_SECONDS = 30 * 60
RETENTION_SECONDS = 24 * 3600

# Settings every job expects: UTC timestamps, adaptive execution with skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Set the settings the library relies on (time zone UTC, AQE)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Where that is unset, a session that runs in
    this one process gets a temporary folder; on a cluster, where executors could not see such a
    folder, a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")
