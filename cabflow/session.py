"""Session helpers: recommended settings and work folders on shared storage.

Library functions never create a session; they take one. Folders for
intermediate tables, checkpoints and stream state are placed under the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster
names storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints of finished steps are removed with the data that used them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "cabflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the context or ``spark.checkpoint.dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering it with the context if needed.

    A cluster names a shared folder in ``spark.checkpoint.dir``; jobs that cut
    lineage or keep state need it, so its absence is an error.
    """
    current = checkpoint_dir(spark)
    if not current:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to storage all executors can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path for one job's tables, under the checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/cabflow-{purpose}-{uuid.uuid4().hex[:12]}"
