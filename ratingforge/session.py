"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings a job over the crawl tables relies on: adaptive execution with
# skew splitting, UTC session time, Arrow for the few pandas steps, removal
# of checkpoint files once nothing refers to them, and no web UI (batch
# jobs report through logs and, where wanted, Spark's event log).
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ratingforge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Creates or reuses a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Jobs cut lineage there and keep their outputs under it, so the folder
    must be reachable from every executor (HDFS, S3, a shared mount).  Only
    a local-mode session without either setting gets a fresh folder of its
    own, since there the one machine is the whole cluster.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ratingforge-checkpoints-")
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "that every executor can reach before running ratingforge jobs")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable output folder for ``job`` under the checkpoint root.

    ``keys`` (typically the input folder) are hashed into the name, so the
    same job over the same inputs writes to, and restarts from, the same
    place, while other inputs get their own folder.
    """
    digest = hashlib.sha1("\x1f".join(keys).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ratingforge-work/{job}/{digest}"
