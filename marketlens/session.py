"""Session settings and the shared work folder.

Jobs that write intermediate or final tables (ingest, reports, streams) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which must
be shared storage on a cluster. Only a local-mode session without that setting
gets a private temporary folder, as in tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI.

    On a cluster, give ``shuffle_partitions`` a generous value (several times
    the executor cores); AQE then coalesces shuffle partitions towards 128 MB,
    splits skewed join partitions, and broadcasts a join side only when its
    runtime size is under 32 MB. Streaming state lives in RocksDB, off the JVM
    heap, so large de-duplication and aggregation state spills to local disk
    and is checkpointed incrementally.
    """
    builder = SparkSession.builder.appName(app)
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.autoBroadcastJoinThreshold", "32m")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets a
    fresh temporary folder; a cluster session without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a shared folder for job outputs"
            )
        root = tempfile.mkdtemp(prefix="marketlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"
