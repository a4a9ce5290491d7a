"""Session construction and shared settings.

Every job runs with the session time zone pinned to UTC (all stored times are UTC instants)
and with adaptive query execution on, so that skewed join keys are split at run time and
small shuffles are coalesced.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. They are applied to an existing session as well, because
# results depend on the UTC session zone.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings recommended for throughput and skew; applied only when building a session.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "claimflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the claimflow jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on (UTC session zone)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset in a local-mode session (tests) a
    fresh folder under the system temporary directory is taken and recorded in the session, so
    that later calls agree. On a cluster the setting must name shared storage: executors are
    lost at any time, and a folder on one machine does not survive that, so it is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name shared storage (for example an object-store "
                "or HDFS folder) when running on a cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="claimflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for an intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
