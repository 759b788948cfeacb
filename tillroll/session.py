"""Session helpers: a configured SparkSession and shared working folders.

Jobs that store tables, stream checkpoints or cut lineage need a folder that
every executor can reach.  The cluster names it in ``spark.checkpoint.dir``;
we read it from the session and only fall back to a fresh temporary folder
when Spark runs in local mode and nothing is configured (tests, laptops).
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tillroll", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and no web UI.

    The master and the number of shuffle partitions are the caller's or the
    cluster's; they are set only if given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Remove checkpoint files once the DataFrames that wrote them are gone.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's stored outputs.

    Reads ``spark.checkpoint.dir``.  When it is unset and Spark runs locally a
    temporary folder is created and registered; on a cluster an unset value
    is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root, unique per call."""
    return posixpath.join(shared_root(spark), "tillroll", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame that
    reads it back, cutting its lineage.  Used for aggregates that several
    later jobs read, so the larger input behind them is processed once.

    The rows are persisted (memory, spilling to disk) while the checkpoint is
    written, so they are computed once rather than once per job.
    """
    shared_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
