"""Keyed result tables kept up to date from micro-batches.

A streaming aggregation in update mode emits, per micro-batch, the rows whose
key changed.  Each batch is written to its own folder
``changes/batch=<id>`` (overwritten if the batch is replayed after a
restart, so replay is idempotent); the current table is, per key, the row of
the highest batch.  Readers see only committed batch folders.

``compact`` writes the current table as a snapshot ``base/upto=<id>`` with a
record under ``compactions/``; readers then take the latest snapshot and the
batches after it, so reads stop growing with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.sources.sinks import COMMIT_OPTIONS, path_exists

BATCH = "batch"


def _changes(root: str) -> str:
    return f"{root.rstrip('/')}/changes"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{_changes(root)}/{BATCH}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows (replacing a replayed batch)."""
    df.write.mode("overwrite").options(**COMMIT_OPTIONS).parquet(batch_folder(root, batch_id))


def upsert_writer(root: str):
    """A ``foreachBatch`` function that appends each batch's changed rows to ``root``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)

    return write


def first_copy_writer(sink: str):
    """A ``foreachBatch`` function that appends each bar's first copy to ``sink``.

    A bar is new when no other batch wrote its ``seq``.  Only the range of
    ``seq`` that the batch covers is looked up, however late its files arrive.
    A replayed batch replaces its own folder.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark, new = df.sparkSession, df.dropDuplicates(["seq"])
        if path_exists(spark, sink):
            low, high = df.agg(F.min("seq"), F.max("seq")).first()
            written = spark.read.schema(f"seq long, {BATCH} long").parquet(sink)
            seen = written.where(F.col("seq").between(low, high) & (F.col(BATCH) != batch_id)).select("seq")
            new = new.join(seen, "seq", "left_anti").select(*df.columns)
        new.write.mode("overwrite").options(**COMMIT_OPTIONS).parquet(f"{sink}/{BATCH}={batch_id:012d}")

    return write


def read_appended(spark: SparkSession, sink: str) -> DataFrame:
    """All rows that ``first_copy_writer`` appended."""
    return spark.read.parquet(sink).drop(BATCH)


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    path = f"{root.rstrip('/')}/compactions"
    if not path_exists(spark, path):
        return None
    marks = [r["upto"] for r in spark.read.schema("upto long").json(path).select("upto").collect()]
    return max(marks) if marks else None


def _rows(spark: SparkSession, root: str) -> DataFrame:
    upto = _latest_snapshot(spark, root)
    changes = spark.read.parquet(_changes(root))
    if upto is None:
        return changes
    base = spark.read.parquet(f"{root.rstrip('/')}/base/upto={upto}").withColumn(BATCH, F.lit(upto))
    return base.unionByName(changes.where(F.col(BATCH) > upto))


def read_current(spark: SparkSession, root: str, keys: list[str], columns: list[str], version: Column | None = None) -> DataFrame:
    """Per key, the ``columns`` of the row with the greatest ``version``, by default the highest batch."""
    newest = F.col(BATCH) if version is None else version
    latest = _rows(spark, root).groupBy(*keys).agg(F.max_by(F.struct(*columns), newest).alias("_row"))
    return latest.select("_row.*")


def compact(spark: SparkSession, root: str, keys: list[str], columns: list[str], version: Column | None = None) -> int | None:
    """Write the current table as a snapshot of every batch so far; return the batch it reaches."""
    if not path_exists(spark, _changes(root)):
        return None
    top = spark.read.parquet(_changes(root)).agg(F.max(BATCH)).first()[0]
    if top is None:
        return None
    if top == _latest_snapshot(spark, root):
        return int(top)  # nothing new: the snapshot in use stays as it is
    current = read_current(spark, root, keys, columns, version)
    current.write.mode("overwrite").options(**COMMIT_OPTIONS).parquet(f"{root.rstrip('/')}/base/upto={top}")
    record = spark.createDataFrame([(int(top),)], "upto long")
    record.coalesce(1).write.mode("overwrite").options(**COMMIT_OPTIONS).json(f"{root.rstrip('/')}/compactions/upto={top}")
    return int(top)
