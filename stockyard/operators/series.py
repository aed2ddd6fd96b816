"""Measures that follow a stock from day to day.

A ticker's bars form one ordered series, and a window over it would put all of
them in one task.  The series is cut into ranges of bars instead.  Each range
also gets the last few bars before it, as many as its measures look back, so
every range is worked out on its own.  What reaches further back, such as the
highest price so far, is carried over as one value per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockyard.functions import normalize_category
from stockyard.operators.cleaning import latest_price_per_day
from stockyard.operators.prepare import LATEST_BARS_SQL, join_all_bars, quotes_sql
from stockyard.operators.ranking import positions_within
from stockyard.session import ensure_checkpoint_dir

BARS_PER_RANGE = 100_000
SHORT_DAYS, LONG_DAYS = 50, 200
# Averages closer than this share of each other count as equal.
EQUAL_SHARE = 1e-9


def _in_range() -> WindowSpec:
    return Window.partitionBy("ticker", "range").orderBy("position")


def _earlier_ranges() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)


def in_ranges(days: DataFrame, before: int, bars_per_range: int) -> DataFrame:
    """Add ``position`` (from 1, by date), ``range`` and ``lent`` to one row per ticker and day.

    The last ``before`` bars of a range appear again in the next one, as ``lent``.
    """
    size = max(before, bars_per_range)
    placed = positions_within(days, ["ticker"], [F.asc("date")])
    own = F.floor((F.col("position") - 1) / size)
    ranges = F.when((F.col("position") - 1) % size >= size - before, F.array(own, own + 1)).otherwise(F.array(own))
    return placed.select("*", F.explode(ranges).alias("range")).withColumn("lent", F.col("range") > own)


def moving_average_crossings(prices: DataFrame, bars_per_range: int = BARS_PER_RANGE) -> DataFrame:
    """Days on which a stock's 50-day average close passes to the other side of its 200-day average.

    The latest version of each day counts, days without a close do not.  The
    first side that a stock takes is no crossing, nor are days with equal averages.
    """
    closes = latest_price_per_day(prices).where(F.col("close").isNotNull()).select("ticker", "date", "close")
    rows = in_ranges(closes, LONG_DAYS - 1, bars_per_range)
    averages = rows.withColumns(
        {name: F.avg("close").over(_in_range().rowsBetween(1 - days, 0)) for name, days in (("short_average", SHORT_DAYS), ("long_average", LONG_DAYS))}
    ).where((F.col("position") >= LONG_DAYS) & ~F.col("lent"))
    gap = F.col("short_average") - F.col("long_average")
    apart = F.abs(gap) > EQUAL_SHARE * F.greatest(F.abs("short_average"), F.abs("long_average"))
    ensure_checkpoint_dir(prices.sparkSession)
    sided = averages.where(apart).withColumn("direction", F.when(gap > 0, "up").otherwise("down")).checkpoint(eager=True)
    last = sided.groupBy("ticker", "range").agg(F.max_by("direction", "position").alias("last"))
    carried = last.select("ticker", "range", F.last("last").over(_earlier_ranges()).alias("carried"))
    previous = F.coalesce(F.lag("direction").over(_in_range()), "carried")
    crossed = sided.join(carried, ["ticker", "range"]).withColumn("previous", previous).where(F.col("previous") != F.col("direction"))
    return crossed.select("ticker", "date", "close", "short_average", "long_average", "direction")


def ticker_risk_report(prices: DataFrame, stocks: DataFrame, bars_per_range: int = BARS_PER_RANGE) -> DataFrame:
    """Per listed ticker: volatility of daily returns, deepest fall from a peak, and beta against its industry.

    Returns compare adjusted closes above 0 of the latest version of each day.
    The industry's return on a day is the mean over its tickers.
    """
    days = latest_price_per_day(prices).where(F.col("adj_close") > 0).select("ticker", "date", "adj_close")
    rows = in_ranges(days, 1, bars_per_range).select(
        "*",
        (F.col("adj_close") / F.lag("adj_close").over(_in_range()) - 1).alias("return"),
        F.max("adj_close").over(_in_range().rowsBetween(Window.unboundedPreceding, 0)).alias("peak"),
    ).where(~F.col("lent"))
    ensure_checkpoint_dir(prices.sparkSession)
    followed = join_all_bars(rows, stocks, witness="date", columns=["sector", "industry"]).checkpoint(eager=True)
    peaks = followed.groupBy("ticker", "range").agg(F.max("peak").alias("highest"))
    carried = peaks.select("ticker", "range", F.max("highest").over(_earlier_ranges()).alias("carried"))
    fall = F.col("adj_close") / F.greatest("peak", "carried") - 1
    falls = followed.join(carried, ["ticker", "range"]).groupBy("ticker").agg(
        normalize_category(F.min("sector")).alias("sector"),
        normalize_category(F.min("industry")).alias("industry"),
        F.count("return").alias("return_count"),
        F.stddev_samp("return").alias("volatility"),
        F.min(F.struct(fall.alias("fall"), "date")).alias("deepest"),
    )
    categories = {name: normalize_category(name) for name in ("sector", "industry")}
    returns = followed.where(F.col("return").isNotNull()).select("ticker", "date", "return", "sector", "industry").withColumns(categories)
    industries = returns.groupBy("sector", "industry", "date").agg(F.avg("return").alias("industry_return"))
    moves = returns.join(industries, ["sector", "industry", "date"]).groupBy("ticker").agg(
        F.covar_samp("return", "industry_return").alias("covariance"), F.var_samp("industry_return").alias("variance")
    )
    several = F.col("return_count") >= 2
    return falls.join(moves, "ticker", "left").select(
        "ticker",
        "sector",
        "industry",
        "return_count",
        F.when(several, F.col("volatility")).alias("volatility"),
        F.col("deepest.fall").alias("max_drawdown"),
        F.col("deepest.date").alias("drawdown_date"),
        F.when(several & (F.col("variance") > 0), F.col("covariance") / F.col("variance")).alias("beta"),
    )


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare.
MOVING_AVERAGE_CROSSINGS_SQL = f"""
WITH a AS (
  SELECT ticker, date, close, avg(close) OVER (w ROWS 49 PRECEDING) AS short_average,
         avg(close) OVER (w ROWS 199 PRECEDING) AS long_average, row_number() OVER w AS position
  FROM {LATEST_BARS_SQL} b WHERE close IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY date)
), s AS (
  SELECT *, CASE WHEN short_average > long_average THEN 'up' ELSE 'down' END AS direction
  FROM a WHERE position >= 200
    AND abs(short_average - long_average) > 1e-9 * greatest(abs(short_average), abs(long_average))
)
SELECT ticker, date, close, short_average, long_average, direction
FROM s QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
"""

TICKER_RISK_REPORT_SQL = f"""
WITH r AS (
  SELECT ticker, date, sector, industry, adj_close / lag(adj_close) OVER w - 1 AS move,
         adj_close / max(adj_close) OVER w - 1 AS fall
  FROM ({quotes_sql(LATEST_BARS_SQL)}) q WHERE adj_close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
), m AS (SELECT *, avg(move) OVER (PARTITION BY sector, industry, date) AS industry_move FROM r)
SELECT ticker, min(sector) AS sector, min(industry) AS industry, count(move) AS return_count,
       stddev_samp(move) AS volatility, min(fall) AS max_drawdown, first(date ORDER BY fall, date) AS drawdown_date,
       covar_samp(move, industry_move) / nullif(var_samp(industry_move) FILTER (WHERE move IS NOT NULL), 0) AS beta
FROM m GROUP BY ticker
"""
