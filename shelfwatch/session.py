"""Session construction and shared work folders.

Jobs that write intermediate or final tables put them below the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage visible to
every executor.  When the setting is absent (a local session, as in tests) a
fresh local folder is created and registered once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "shelfwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; timestamps are zone-less, so the session zone only
    matters for the few UTC load stamps and is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.sql.parquet.aggregatePushdown", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a local one if unset.

    A cluster names shared storage in ``spark.checkpoint.dir``; that value is
    used as is.  Only a local-mode session without the setting gets a fresh
    local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="shelfwatch-ckpt-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/shelfwatch/{label}-{uuid.uuid4().hex[:12]}"
