"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive
# execution (coalesces small shuffles, splits skewed join partitions),
# Arrow batches for the few Python stages, and removal of checkpoint files
# once the DataFrames that made them are gone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own; a cluster must name one,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerlens/{label}-{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def warehouse_dir(spark: SparkSession) -> str:
    """Where jobs write their table snapshots.

    ``spark.ledgerlens.warehouse`` if set, else a ``warehouse`` folder under
    the shared checkpoint folder.
    """
    configured = spark.conf.get("spark.ledgerlens.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ledgerlens-warehouse"


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Used where several later steps read the same expensive rows, so that
    they are computed once and survive a lost executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
