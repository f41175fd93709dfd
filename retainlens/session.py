"""Session helpers: a recommended session and the shared work folder.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and write round-trip outputs
under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage; only a local-mode session without one gets a
private folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "retainlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    session = builder.getOrCreate()
    if (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.master.startswith("local")):
        checkpoint_root(session)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the SparkContext if only configured.

    Raises when no folder is configured on a cluster: a machine-local temporary
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="retainlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/retainlens/{purpose}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured number of shuffle partitions, used to size range buckets."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
