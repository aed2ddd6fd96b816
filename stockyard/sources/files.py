"""Readers for delimited files and the table/SQL conveniences around them.

These read files directly (CSV with or without a header, or text lines split
by position); the raw Parquet tables have their own readers in ``tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.sources.sinks import CSV_ROUND_TRIP


def read_csv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """Read CSV files whose header names the columns; the header must match ``schema``.

    Each file's header line is dropped.  ``FAILFAST`` stops at a malformed
    value; ``PERMISSIVE`` turns it into NULL.
    """
    return (
        spark.read.options(**CSV_ROUND_TRIP)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", mode)
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring column types from the values (one extra pass)."""
    return spark.read.options(**CSV_ROUND_TRIP).option("header", True).option("inferSchema", True).csv(path)


def read_delimited_lines(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: str | None = None
) -> DataFrame:
    """Read text lines and take ``sep``-separated fields by position into ``schema``.

    Lines equal to ``header`` (for example repeated where files were
    concatenated) are dropped wherever they occur.
    """
    lines = spark.read.text(path)
    if header is not None:
        lines = lines.where(F.col("value") != header)
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd"}
    parsed = lines.select(F.from_csv("value", schema.simpleString()[len("struct<"):-1].replace(":", " "), options).alias("r"))
    return parsed.select("r.*")


def create_external_table(spark: SparkSession, name: str, schema: T.StructType, location: str, fmt: str = "parquet") -> None:
    """Declare table ``name`` over ``location`` unless it already exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} LOCATION '{location}'")


def load_overwrite(df: DataFrame, table: str) -> None:
    """Replace the contents of ``table`` with ``df``, columns bound by the table's order."""
    spark = df.sparkSession
    df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``query`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
