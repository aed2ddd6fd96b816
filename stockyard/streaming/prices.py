"""Streaming jobs over daily bars arriving as Parquet files in a landing folder.

Each job reads the landing folder with ``readStream`` (files in arrival
order, ``max_files`` per micro-batch), keeps its progress in
``checkpoint`` and can be stopped and restarted at any point: the file sink
and the per-batch changelog both make replayed batches harmless.

* Enriched bars use the Parquet file sink, whose metadata log makes each
  micro-batch exactly-once.
* First copies and quarantined bars are looked up by ``seq`` in what earlier
  batches wrote, so files may land in any order and no state is kept.
* The latest bar per day is resolved by version when its table is read; the
  reports run a stateful aggregation in update mode and write changed keys
  through ``changelog``.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.functions import daily_gain, normalize_category, pct_change, year_of
from stockyard.operators.cleaning import PRICE_COLUMNS, failed_checks
from stockyard.operators.prepare import company_dimension, join_dimension
from stockyard.session import work_path
from stockyard.schema import BAR_COLUMNS, PRICES, QUOTE_COLUMNS, TICKER_YEAR_REPORT
from stockyard.streaming import changelog

# Landed files that one micro-batch takes, unless the caller asks otherwise.
MAX_FILES = 100

# Buckets of a frozen company dimension too large to broadcast, per listing.
LISTINGS_PER_BUCKET = 1_000_000


def frozen_dimension(stocks: DataFrame) -> DataFrame:
    """The company dimension computed once for a stream's lifetime.

    A stream-static join re-runs its static side on every micro-batch; the
    frozen dimension makes that a read of a table bucketed by ticker.  Spark
    broadcasts a small one; to meet a larger one, each micro-batch shuffles only
    its own bars.  Listings added later are picked up when the stream restarts.
    """
    spark = stocks.sparkSession
    name = f"stockyard_companies_{uuid.uuid4().hex}"
    buckets = max(spark.sparkContext.defaultParallelism, math.ceil(stocks.count() / LISTINGS_PER_BUCKET))
    (
        company_dimension(stocks)
        .write.bucketBy(buckets, "ticker")
        .sortBy("ticker")
        .option("path", work_path(spark, "frozen-companies"))
        .saveAsTable(name)
    )
    return spark.table(name)


def _quotes(spark: SparkSession, landing: str, stocks: DataFrame, max_files: int) -> DataFrame:
    # A micro-batch's files bound the rows one ticker can bring to a task.
    bars = read_bar_stream(spark, landing, max_files).select(*BAR_COLUMNS)
    return join_dimension(bars, frozen_dimension(stocks), witness="date").select(*QUOTE_COLUMNS)


def read_bar_stream(spark: SparkSession, landing: str, max_files: int = MAX_FILES) -> DataFrame:
    """Bars arriving as Parquet files under ``landing``, oldest file first."""
    return (
        spark.readStream.schema(PRICES)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_prepare_quotes(
    spark: SparkSession, landing: str, stocks: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Enrich arriving bars with their company and append them to the quotes folder ``sink``."""
    quotes = _quotes(spark, landing, stocks, max_files)
    return _start(quotes.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)


def start_dedupe_prices(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, available_now: bool = True,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Append the first copy of every arriving bar to the clean folder ``sink``."""
    bars = read_bar_stream(spark, landing, max_files).select(*PRICE_COLUMNS)
    return _start(bars.writeStream.foreachBatch(changelog.first_copy_writer(sink)), checkpoint, available_now)


def start_invalid_price_rows(
    spark: SparkSession, landing: str, quarantine: str, clean: str, checkpoint: str, available_now: bool = True,
    max_files: int = MAX_FILES,
) -> list[StreamingQuery]:
    """Send failing bars (once each, with their reasons) to ``quarantine`` and the rest to ``clean``.

    Two queries share the source, each with its own progress under ``checkpoint``.
    """
    bars = read_bar_stream(spark, landing, max_files).withColumn("reasons", failed_checks())
    bad = bars.where(F.size("reasons") > 0).select("seq", "ticker", "date", "reasons")
    good = bars.where(F.size("reasons") == 0).select(*PRICE_COLUMNS)
    return [
        _start(rows.writeStream.foreachBatch(changelog.first_copy_writer(sink)), f"{checkpoint}/{name}", available_now)
        for rows, sink, name in ((bad, quarantine, "quarantine"), (good, clean, "clean"))
    ]


def start_latest_price_per_day(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Maintain, per ``(ticker, date)``, the bar with the greatest ``(loaded_at, seq)`` in ``table``."""
    keep = changelog.upsert_writer(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("ticker", "date").agg(F.max_by(F.struct(*PRICE_COLUMNS), _version()).alias("bar"))
        keep(latest.select("bar.*"), batch_id)

    return _start(read_bar_stream(spark, landing, max_files).writeStream.foreachBatch(write), checkpoint, available_now)


def _version() -> Column:
    return F.struct("loaded_at", "seq")


def read_latest_price_per_day(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_current(spark, table, ["ticker", "date"], PRICE_COLUMNS, _version())


def compact_latest_price_per_day(spark: SparkSession, table: str) -> int | None:
    """Snapshot the maintained latest-bar table (run between stream batches or after a stop)."""
    return changelog.compact(spark, table, ["ticker", "date"], PRICE_COLUMNS, _version())


def start_ticker_year_stats(
    spark: SparkSession, landing: str, stocks: DataFrame, table: str, checkpoint: str, available_now: bool = True,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Keep the ticker-year report in ``table`` up to date; late bars update their ticker-year."""
    quotes = _quotes(spark, landing, stocks, max_files)
    close = F.col("close")
    has_close = close.isNotNull()
    stats = quotes.groupBy("ticker", year_of("date").alias("year")).agg(
        F.min("name").alias("name"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.avg("volume").alias("average_volume"),
        F.min_by(close, F.when(has_close, F.struct("date", close))).alias("first_close"),
        F.max_by(close, F.when(has_close, F.struct("date", -close))).alias("last_close"),
    )
    report = stats.select(
        "name", "ticker", "year", "low", "high", "average_volume",
        pct_change("first_close", "last_close").alias("percentage_change"),
    )
    writer = report.writeStream.outputMode("update").foreachBatch(changelog.upsert_writer(table))
    return _start(writer, checkpoint, available_now)


def read_ticker_year_stats(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_current(spark, table, ["ticker", "year"], TICKER_YEAR_REPORT.fieldNames())


INDUSTRY_COLUMNS = [
    "sector", "industry", "year", "percentage", "max_percentage",
    "max_ticker_percentage", "max_volume", "max_ticker_volume",
]


def start_industry_year_report(
    spark: SparkSession, landing: str, stocks: DataFrame, table: str, checkpoint: str, available_now: bool = True,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Keep the industry-year report in ``table`` up to date as bars arrive."""
    quotes = _quotes(spark, landing, stocks, max_files)
    rows = quotes.select(
        normalize_category("sector").alias("sector"),
        normalize_category("industry").alias("industry"),
        year_of("date").alias("year"),
        "ticker", "open", "close", "volume",
        daily_gain().alias("gain"),
    )

    def leader(value: str):
        v = F.col(value)
        return F.min_by("ticker", F.when(v.isNotNull(), F.struct(-v, F.col("ticker"))))

    stats = rows.groupBy("sector", "industry", "year").agg(
        F.sum("open").alias("total_open"),
        F.sum("close").alias("total_close"),
        F.max("gain").alias("max_percentage"),
        leader("gain").alias("max_ticker_percentage"),
        F.max("volume").alias("max_volume"),
        leader("volume").alias("max_ticker_volume"),
    )
    report = stats.withColumn("percentage", pct_change("total_open", "total_close")).select(*INDUSTRY_COLUMNS)
    writer = report.writeStream.outputMode("update").foreachBatch(changelog.upsert_writer(table))
    return _start(writer, checkpoint, available_now)


def read_industry_year_report(spark: SparkSession, table: str) -> DataFrame:
    current = changelog.read_current(spark, table, ["sector", "industry", "year"], INDUSTRY_COLUMNS)
    return current.orderBy(F.desc_nulls_last("percentage"), "sector", "industry", "year")
