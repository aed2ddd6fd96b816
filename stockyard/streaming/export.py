"""Streaming parse of export files: good rows to the quotes folder, bad lines to quarantine.

The landing folder receives the export's lines as Parquet files (columns
``file``, ``line_no``, ``line``); each micro-batch takes ``max_files`` of
them.  The file sinks record every committed batch, so a file is processed
once even across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockyard.schema import QUOTE_LINES
from stockyard.sources.export import parse_quote_lines, quarantine_quote_lines


def read_line_stream(spark: SparkSession, landing: str, max_files: int = 100) -> DataFrame:
    return (
        spark.readStream.schema(QUOTE_LINES)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def start_parse_quote_lines(
    spark: SparkSession, landing: str, quotes: str, quarantine: str, checkpoint: str, available_now: bool = True,
    max_files: int = 100,
) -> list[StreamingQuery]:
    """Two queries over the arriving lines: parsed rows to ``quotes``, rejected lines to ``quarantine``."""
    lines = read_line_stream(spark, landing, max_files)
    started = []
    for df, path, name in (
        (parse_quote_lines(lines), quotes, "quotes"),
        (quarantine_quote_lines(lines), quarantine, "quarantine"),
    ):
        writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(writer.start())
    return started
