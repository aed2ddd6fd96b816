"""Session construction and the shared work folder.

Jobs that must cut lineage or keep state (checkpoints, streaming progress,
incremental commit logs) keep it under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never takes state with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects: adaptive execution re-plans joins
# from real sizes (broadcasting only a side measured below the threshold,
# splitting skewed partitions otherwise) and coalesces small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Target bytes of input per initial shuffle partition.
BYTES_PER_SHUFFLE_PARTITION = 64 * 1024 * 1024


def build_session(app_name: str = "stockyard", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session may leave it unset and keeps job state in its warehouse.  On
    a cluster that folder could lie on one machine, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not root and not (master == "local" or master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register ``spark.checkpoint.dir`` with the context so ``checkpoint()`` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stockyard/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, path: str) -> DataFrame:
    """The rows of ``frame``, written once to ``path`` and read back, so that nothing upstream runs twice."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def work_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh ``work_path`` for rows that one job needs while it runs; the folder is removed at the end."""
    path = work_path(spark, name)
    try:
        yield path
    finally:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's summary (no data read)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(target).getLength())


def size_shuffles(spark: SparkSession, path: str) -> int:
    """Set the initial shuffle partition count from the input size and return it.

    Adaptive execution starts from this many partitions and coalesces them
    to the advisory size, so partitions stay small enough to sort and
    aggregate in executor memory however large the input grows.
    """
    wanted = input_bytes(spark, path) // BYTES_PER_SHUFFLE_PARTITION
    partitions = max(spark.sparkContext.defaultParallelism, wanted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


def shuffle_partitions(spark: SparkSession) -> int:
    """The shuffle partition count jobs should use for explicit repartitioning."""
    initial = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(initial) if initial else 0)
