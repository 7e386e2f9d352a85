"""Session construction and the shared working folder of a job.

Jobs that write (tables, reports, snapshots, stream sinks) put their output under the
folder named by ``spark.checkpoint.dir``: on a cluster that setting names shared storage
that every executor and a restarted driver can see. A machine-local folder is only
chosen when the session runs in local mode and nothing was configured.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "clicklens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """The session's default parallelism (its cores), or the shuffle setting when the
    session has no SparkContext (Spark Connect)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions have no SparkContext
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set for the session if needed.

    An unset directory is only filled in for local sessions (tests, laptops). On a
    cluster it must be configured, because a driver-local folder is invisible to
    executors and lost with the driver.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect: the server's setting is the only one
        if configured:
            return configured.rstrip("/")
        raise ValueError("spark.checkpoint.dir must be set for this session") from None
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError("spark.checkpoint.dir must name shared storage on a cluster")
    root = tempfile.mkdtemp(prefix="clicklens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory to write to."""
    checkpoint_root(spark)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that nothing refers to any more.

    It does so when the driver collects garbage, which may otherwise be long after a job has
    filled the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/clicklens-jobs/{name}-{uuid.uuid4().hex[:12]}"
