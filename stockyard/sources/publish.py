"""Putting a finished folder in the place of an earlier one.

A report is written in full beside its destination and swapped in by renaming.
The steps are ordered so that a run stopped anywhere loses nothing:

1. write ``_name.staged-<id>`` and wait for its job to commit;
2. rename it to ``_name.next``: from here on the new report counts;
3. rename the folder in place, if any, to ``_name.replaced-<id>``;
4. rename ``_name.next`` to ``name``.

Before step 2 readers find the old report.  After it ``settle``, which every
committed read and every later run calls first, carries out the steps that are
left.  Replaced folders stay beside the report until their owner removes them;
their names start with ``_``, so Spark skips them when it reads the parent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The file system of a path and the path on it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, target = _located(spark, path)
    return bool(fs.exists(target))


def rename(spark: SparkSession, source: str, destination: str) -> None:
    fs, old = _located(spark, source)
    new = _located(spark, destination)[1]
    # Some file systems would move the folder into an existing one.
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(f"{source} could not be renamed to {destination}")


def _beside(path: str, suffix: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.{suffix}" if parent or path.startswith("/") else f"_{name}.{suffix}"


def settle(spark: SparkSession, path: str) -> None:
    """Finish the swap of a report that was complete when its run stopped."""
    following = _beside(path, "next")
    if not path_exists(spark, following):
        return
    if path_exists(spark, path):
        rename(spark, path, _beside(path, f"replaced-{uuid.uuid4().hex}"))
    rename(spark, following, path)


def publish(spark: SparkSession, path: str, write: Callable[[str], None], replace: bool = True) -> None:
    """Let ``write`` fill a new folder, then put it at ``path``.

    Without ``replace`` an existing folder at ``path`` is an error, and nothing is written.
    """
    settle(spark, path)
    if not replace and path_exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staged = _beside(path, f"staged-{uuid.uuid4().hex}")
    write(staged)
    rename(spark, staged, _beside(path, "next"))
    settle(spark, path)
