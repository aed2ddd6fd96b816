"""Readers and small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import work_path

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows of ``frame``, written once to the shared work folder and read back.

    Later steps then start from files every executor can reach: nothing
    upstream runs twice, and a lost executor costs only its running tasks.
    """
    spark = frame.sparkSession
    path = work_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python at most ``rows`` rows at a time in what runs meanwhile.

    Both the executor and its Python workers hold a batch more than once, which
    for whole texts in Spark's usual batches of 10,000 rows takes much memory.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def remainder(key: Column, modulus: int) -> Column:
    """CRC-32 of the key's text modulo ``modulus``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


# Rows of a key table that may be broadcast: at 16 to 40 bytes each, under 100 MB.
BROADCAST_ROWS = 2_000_000


def sized(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast when few enough; a larger table joins by a shuffle.

    Pass stored rows of numbers or short strings: they are counted first.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def numbered(docs: DataFrame) -> DataFrame:
    """``row``, a number of its own for every row, and ``doc``, the row itself; stored, so the numbers stay."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``numbered`` rows whose number is not in the one column of ``rejected``."""
    gone = sized(stored(rejected.toDF("row"), "rejected"))
    return rows.join(gone, "row", "left_anti").select("doc.*")
