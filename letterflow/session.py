"""Session helpers: recommended settings and the shared work folder.

Jobs that write intermediate or target data put it under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage (HDFS, S3, ABFS, ...) so that every executor, and a restarted driver,
sees the same files.  Only in local mode, where the machine's disk *is* the
shared storage, is a private temporary folder created when the setting is
missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins at run time
# (broadcasting a side only once its measured size is known to be small),
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (one row per key in the de-duplication stream) on local
    # disk with RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Batch jobs open no web server; pass spark.ui.enabled=true to inspect a run.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "letterflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job files.

    That is ``spark.checkpoint.dir``, or else a checkpoint folder already set on
    the SparkContext.  When neither is set and Spark runs in local mode, a
    fresh temporary folder is created and set as the checkpoint folder.  On a
    cluster a missing setting is an error: a machine-local folder would not be
    visible to the executors."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no local SparkContext: the setting is all.
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        return root.rstrip("/")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # The context adds a unique sub-folder; its parent is the setting.
            return current.rstrip("/").rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="letterflow-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-before-used folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/letterflow/{purpose}-{uuid.uuid4().hex}"
