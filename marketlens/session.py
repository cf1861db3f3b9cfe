"""Where jobs write, and the few session settings the library relies on.

Jobs that store something (appended rows, quarantined input, the feature table,
models, streaming checkpoints) write below the shared folder that the cluster
names in ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so runs never
overwrite each other and nothing has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder from ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because executors and the driver
    need a folder they all see.  In local mode, where one machine is the whole
    cluster, a missing setting is filled with a new temporary folder.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get(CHECKPOINT_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder all executors share"
            )
        path = tempfile.mkdtemp(prefix="marketlens-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/marketlens/{name}-{uuid.uuid4().hex[:12]}"


# Settings for large runs.  Adaptive execution re-plans joins and partition counts
# from measured sizes: it switches a join to broadcast only when the measured side
# is small, splits skewed join partitions and merges small shuffle partitions.
# Streaming state (one row per open key) lives in RocksDB instead of the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def cluster_session(app_name: str, checkpoint_dir: str, **overrides: str) -> SparkSession:
    """A session with :data:`CLUSTER_SETTINGS` and the shared folder for checkpoints."""
    builder = SparkSession.builder.appName(app_name).config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in {**CLUSTER_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
