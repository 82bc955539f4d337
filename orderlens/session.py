"""Session settings the jobs are tuned for, and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins and splits
# skewed partitions at run time; UTC keeps timestamp_ntz arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps one key per line id; RocksDB keeps that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# What a task takes from files or a shuffle. Compressed rows take about twenty times that in hash tables and sorts.
SHUFFLE_BYTES_PER_TASK = 8 << 20
FILE_BYTES_PER_TASK = 32 << 20


def fit_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Let the number of tasks, not the memory of each, grow with an input of ``input_bytes``.

    Shuffles start with enough partitions for the input and adaptive execution merges small ones. The
    task sizes are left alone where the session has its own."""
    for key, size in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES_PER_TASK),
                      ("spark.sql.files.maxPartitionBytes", FILE_BYTES_PER_TASK)):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(size))
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = int(spark.conf.get(first, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    # Joins and copies shuffle up to twice the bytes of the compressed files.
    wanted = 2 * input_bytes // SHUFFLE_BYTES_PER_TASK
    if wanted > now:
        spark.conf.set(first, str(wanted))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "orderlens") -> SparkSession:
    """A session for local runs and tests, keeping its warehouse and logs in a
    fresh local folder. On a cluster use the cluster's session."""
    scratch = tempfile.mkdtemp(prefix="orderlens-local-")
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.extraJavaOptions", f"-Dderby.stream.error.file={scratch}/derby.log")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is only
    read. When it is unset (local runs, tests) a fresh local folder is taken.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="orderlens-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
