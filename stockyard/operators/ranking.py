"""Positions of daily rows within their industry-year, by gain or by volume.

A window ``row_number() OVER (PARTITION BY sector, industry, year ...)``
sends a whole industry-year to one task, and one industry-year can hold a
large share of all bars (a hot ticker).  Here the rows are instead sorted
by the full ordering key with a range shuffle, which splits a hot group
across many partitions.  Each row's position is the number of rows of its
group in earlier partitions plus its rank inside its own partition; the
per-partition counts form a table no larger than partitions + groups.

The sorted rows are checkpointed to the shared checkpoint folder before
their partition ids are used, so a recomputation after a lost executor sees
the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions import daily_gain, normalize_category, year_of
from stockyard.operators.industry import INDUSTRY_KEYS
from stockyard.operators.prepare import join_all_bars
from stockyard.session import ensure_checkpoint_dir, shuffle_partitions, stored, work_path

PART = "_range_part"
ROW = "_row_id"


def positions_within(df: DataFrame, keys: list[str], order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ...) of each row within ``keys`` in ``order``.

    Rows tied on every ordering column take consecutive positions in any order.
    One range shuffle sorts the rows; every later step touches only the
    per-partition counts (at most partitions + groups rows), so the work per
    task is bounded by a range partition, not by a group.  The counts are stored,
    so Spark knows their size: it broadcasts them if they are small, and shuffles
    the sorted rows once more only if there are too many groups for that.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    sort_key = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    # After the in-partition sort, monotonically_increasing_id grows along the
    # order inside each partition.  A reliable checkpoint in the shared
    # checkpoint folder fixes partitions and ids, so every later step (and any
    # recomputation after a lost executor) sees the same ids.
    ranked = (
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns({PART: F.spark_partition_id(), ROW: F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy(PART, *keys).agg(F.count(F.lit(1)).alias("_rows"), F.min(ROW).alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        PART, *keys, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_base")
    )
    joined = ranked.join(stored(starts, work_path(spark, "range-starts")), [PART, *keys], "inner")
    position = (F.col("_base") + F.col(ROW) + F.lit(1)).cast("int")
    return joined.withColumn("position", position).drop(PART, ROW, "_base")


TIE = "_copy"
ROWS_PER_PARTITION = 2_000_000


def _partitions_for(prices: DataFrame) -> int:
    """Enough range partitions for the bars; Parquet answers the count from its file footers."""
    return max(shuffle_partitions(prices.sparkSession), prices.count() // ROWS_PER_PARTITION)


def _daily_rows(prices: DataFrame, stocks: DataFrame, measure_name: str, measure: Column) -> DataFrame:
    # TIE tells exact copies of a bar apart (their position in the input
    # split), so the range shuffle can split even a huge group of copies.
    bars = prices.select("ticker", "date", measure.alias(measure_name), F.monotonically_increasing_id().alias(TIE))
    tagged = join_all_bars(bars, stocks, witness="date", columns=["sector", "industry"])
    return tagged.select(
        normalize_category("sector").alias("sector"),
        normalize_category("industry").alias("industry"),
        year_of("date").alias("year"),
        "ticker",
        "date",
        measure_name,
        TIE,
    )


def rank_daily_gains(prices: DataFrame, stocks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every quotes row with its position by gain (descending, NULL last), then ticker, then date."""
    rows = _daily_rows(prices, stocks, "gain", daily_gain())
    order = [F.desc_nulls_last("gain"), F.asc("ticker"), F.asc("date"), F.asc(TIE)]
    ranked = positions_within(rows, INDUSTRY_KEYS, order, partitions or _partitions_for(prices))
    return ranked.select(*INDUSTRY_KEYS, "ticker", "date", "gain", "position")


def rank_daily_volumes(prices: DataFrame, stocks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every quotes row with its position by volume (descending, NULL last), then ticker, then date."""
    rows = _daily_rows(prices, stocks, "volume", F.col("volume"))
    order = [F.desc_nulls_last("volume"), F.asc("ticker"), F.asc("date"), F.asc(TIE)]
    ranked = positions_within(rows, INDUSTRY_KEYS, order, partitions or _partitions_for(prices))
    return ranked.select(*INDUSTRY_KEYS, "ticker", "date", "volume", "position")


def top_per_group(rows: DataFrame, keys: list[str], order: list[Column], count: int = 1) -> DataFrame:
    """The first ``count`` rows of each group in ``order``.

    Every task first drops what cannot be among them, so only its best few rows
    per group are shuffled, however large the group.
    """
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_nth", nth).where(F.col("_nth") <= count).drop("_nth")


def attach_leaders(stats: DataFrame, gainers: DataFrame, traders: DataFrame, keys=INDUSTRY_KEYS) -> DataFrame:
    """Join per-group figures to the top gainer and the top trader of each group (inner, on ``keys``)."""
    return stats.join(gainers, list(keys), "inner").join(traders, list(keys), "inner")


def industry_year_report_ranked(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """The industry-year report built from each group's top rows: a cross-check of the aggregate form."""
    from stockyard.operators.industry import industry_partials, industry_year_stats

    stats = industry_year_stats(industry_partials(prices, stocks)).select(*INDUSTRY_KEYS, "percentage")

    def leaders(measure_name: str, measure: Column, value: str, ticker: str) -> DataFrame:
        rows = _daily_rows(prices, stocks, measure_name, measure)
        top = top_per_group(rows, INDUSTRY_KEYS, [F.desc_nulls_last(measure_name), F.asc("ticker")])
        # Without any value there is no leader.
        return top.select(*INDUSTRY_KEYS, F.col(measure_name).alias(value), F.when(F.col(measure_name).isNotNull(), F.col("ticker")).alias(ticker))

    gainers = leaders("gain", daily_gain(), "max_percentage", "max_ticker_percentage")
    traders = leaders("volume", F.col("volume"), "max_volume", "max_ticker_volume")
    report = attach_leaders(stats, gainers, traders)
    return report.select(
        *INDUSTRY_KEYS, "percentage", "max_percentage", "max_ticker_percentage", "max_volume", "max_ticker_volume"
    ).orderBy(F.desc_nulls_last("percentage"), *INDUSTRY_KEYS)


def _rank_sql(measure: str, expr: str) -> str:
    from stockyard.operators.prepare import QUOTES_SQL

    return f"""
SELECT sector, industry, year, ticker, date, {measure},
       CAST(row_number() OVER (PARTITION BY sector, industry, year
                               ORDER BY {measure} DESC NULLS LAST, ticker, date) AS INTEGER) AS position
FROM (
  SELECT CASE WHEN sector IS NULL OR sector IN ('', 'N/A') THEN 'N/A' ELSE sector END AS sector,
         CASE WHEN industry IS NULL OR industry IN ('', 'N/A') THEN 'N/A' ELSE industry END AS industry,
         CAST(year(date) AS INTEGER) AS year, ticker, date, {expr} AS {measure}
  FROM ({QUOTES_SQL}) q
) r
"""


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare.
RANK_DAILY_GAINS_SQL = _rank_sql("gain", "(close - open) / nullif(open, 0) * 100")
RANK_DAILY_VOLUMES_SQL = _rank_sql("volume", "volume")
