"""Session and scratch-location helpers.

Jobs that persist tables or cut lineage write below the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage set by
the operator; only a local-mode session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "sluice", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library's plans assume.

    Adaptive execution is on so that joins pick their algorithm from runtime
    sizes, small shuffle partitions coalesce and skewed partitions split.  The
    web UI is off.  The session zone is pinned to UTC, although no job depends on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When
    neither is set and the session runs in local mode, a fresh temporary folder is
    created and registered; a cluster session without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="sluice-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/sluice/{job}/{uuid.uuid4().hex}"
