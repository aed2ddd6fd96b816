"""Writers for tables and reports, and readers for what they wrote.

Every folder is written beside its destination and swapped in once its job has
committed (``stockyard.sources.publish``), so a stopped run leaves the earlier
output in place.  ``read_committed_*`` refuse a folder without ``_SUCCESS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.sources.publish import path_exists, publish, settle

# Keep task output out of the final folder until the whole job commits.
COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}

# CSV options under which text survives a write and read back unchanged:
# fields are quoted when needed with inner quotes doubled, surrounding white
# space is kept, and NULL is an empty field.  An empty string is written as "",
# which other readers can tell from NULL; Spark's own reads both as NULL.
CSV_ROUND_TRIP = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
CSV_WRITE_ONLY = {"emptyValue": '""'}
# A compressed file is read by one task, so its length is bounded.
CSV_COMPRESSED = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", compressed: bool = False) -> None:
    """Replace ``path`` with CSV files (one header line per file when ``header``).

    ``compressed`` ones are gzip files (``.csv.gz``), which CSV readers open as they are.
    """
    writer = df.write.options(**COMMIT_OPTIONS, **CSV_ROUND_TRIP, **CSV_WRITE_ONLY).option("header", header).option("sep", sep)
    publish(df.sparkSession, path, (writer.options(**CSV_COMPRESSED) if compressed else writer).csv)


def write_tsv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headerless tab-separated lines."""
    write_csv(df, path, header=False, sep="\t")


def write_text_lines(df: DataFrame, path: str, template: str, columns: list[str]) -> None:
    """Write one ``format_string(template, *columns)`` line per row to a new folder.

    Fails if ``path`` already exists, so an earlier report is never mixed in.
    """
    lines = df.select(F.format_string(template, *[F.col(c) for c in columns]).alias("value"))
    publish(df.sparkSession, path, lines.write.options(**COMMIT_OPTIONS).text, replace=False)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a Parquet table."""
    publish(df.sparkSession, path, df.write.options(**COMMIT_OPTIONS).parquet)


def write_json(df: DataFrame, path: str) -> None:
    """Replace ``path`` with JSON lines in one file, for a few rows such as a run's counts."""
    publish(df.sparkSession, path, df.coalesce(1).write.options(**COMMIT_OPTIONS).json)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a folder whose writing job committed (``_SUCCESS`` present)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _require_committed(spark: SparkSession, path: str) -> None:
    settle(spark, path)
    if not is_committed(spark, path):
        raise FileNotFoundError(f"{path} holds no completed output (no _SUCCESS marker)")


def read_committed_csv(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True, sep: str = ","
) -> DataFrame:
    """Read a committed CSV folder with ``schema``; with a header, its names are checked."""
    _require_committed(spark, path)
    reader = spark.read.options(**CSV_ROUND_TRIP).option("sep", sep).option("mode", "FAILFAST")
    if header:
        reader = reader.option("header", True).option("enforceSchema", False)
    return reader.schema(schema).csv(path)


def read_committed_parquet(spark: SparkSession, path: str) -> DataFrame:
    _require_committed(spark, path)
    return spark.read.parquet(path)

