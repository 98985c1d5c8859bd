"""Session construction and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time so timestamps print and bucket
# the same on every executor, AQE for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast switch from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# A task that drops copies or counts groups keeps them in memory, so what it holds
# follows from what it reads. Spark joins small shares again, so that a small table
# doesn't get more tasks than it needs.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


# A key's rows come together in one of a number of shuffle partitions that Spark never
# splits, so a larger table needs more of them: one for this much of its files.
SHUFFLE_SHARE_BYTES = 8 << 20
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Goes before the other where Spark joins small partitions again, and has no effect elsewhere.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
JOINS_PARTITIONS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled")


def bound_tasks(spark: SparkSession, table_bytes: int) -> None:
    """Let more tasks share a larger table, unless the session has sizes of its own.

    The number of shuffle partitions is only raised, as a job may read a large
    table and a small one.
    """
    for key, value in TASK_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    joins = all(spark.conf.get(key).lower() == "true" for key in JOINS_PARTITIONS)
    number = INITIAL_PARTITIONS if joins else SHUFFLE_PARTITIONS
    present = int(spark.conf.get(number, None) or spark.conf.get(SHUFFLE_PARTITIONS))
    wanted = -(-table_bytes // SHUFFLE_SHARE_BYTES)
    if wanted > present:
        spark.conf.set(number, wanted)


def build_session(app: str = "eventide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put checkpoints, streaming state and result tables there so that any
    executor can read what another wrote, and so that a lost executor never
    takes a result with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, S3, a shared mount)")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/eventide/{job}/{uuid.uuid4().hex}"
