"""Long views of a stock: monthly bars, rising years, and its place among its industry's companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import normalize_category, pct_change
from stockyard.operators.cleaning import latest_price_per_day
from stockyard.operators.industry import INDUSTRY_KEYS
from stockyard.operators.prepare import LATEST_BARS_SQL, QUOTES_SQL, enrich
from stockyard.operators.ticker_year import TICKER_YEAR_STATS_SQL, ticker_year_summary

SHORTEST_STREAK = 3


def monthly_price_bars(prices: DataFrame) -> DataFrame:
    """One bar per ticker and month over the latest version of each day."""

    def at(value: str, pick):
        return pick(value, F.when(F.col(value).isNotNull(), F.col("date"))).alias(value)

    days = latest_price_per_day(prices)
    return days.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        at("open", F.min_by),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        at("close", F.max_by),
        at("adj_close", F.max_by),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def rising_year_streaks(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Runs of three or more consecutive years in which a ticker's close rose, with the total change."""
    years = enrich(ticker_year_summary(prices), stocks, witness="year", columns=["name"])
    rising = years.filter(pct_change("first_close", "last_close") > 0)
    # Consecutive years keep the same distance from their position.
    run = F.col("year") - F.row_number().over(Window.partitionBy("ticker").orderBy("year"))
    streaks = rising.withColumn("run", run).groupBy("ticker", "name", "run").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("year_count"),
        pct_change(F.min_by("first_close", "year"), F.max_by("last_close", "year")).alias("total_change"),
    )
    return streaks.filter(F.col("year_count") >= SHORTEST_STREAK).drop("run")


def industry_company_ranking(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Each ticker-year's rank by change among its industry's, the industry's mean change, and its volume share.

    The windows see one row per ticker and year, never the bars.
    """
    years = enrich(ticker_year_summary(prices), stocks, witness="year", columns=["name", "sector", "industry"])
    placed = years.select(
        normalize_category("sector").alias("sector"),
        normalize_category("industry").alias("industry"),
        "year",
        "ticker",
        "name",
        pct_change("first_close", "last_close").alias("percentage_change"),
        F.coalesce("total_volume", F.lit(0.0)).alias("traded"),
    )
    peers = Window.partitionBy(*INDUSTRY_KEYS)
    rank = F.rank().over(peers.orderBy(F.desc_nulls_last("percentage_change"))).cast("bigint")
    return placed.select(
        *INDUSTRY_KEYS,
        "ticker",
        "name",
        "percentage_change",
        F.when(F.col("percentage_change").isNotNull(), rank).alias("change_rank"),
        F.avg("percentage_change").over(peers).alias("industry_mean_change"),
        F.try_divide(F.col("traded"), F.sum("traded").over(peers)).alias("volume_share"),
    )


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare.
MONTHLY_PRICE_BARS_SQL = f"""
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
       first(open ORDER BY date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       first(close ORDER BY date DESC) FILTER (WHERE close IS NOT NULL) AS close,
       first(adj_close ORDER BY date DESC) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
       sum(volume) AS volume, count(*) AS trading_days
FROM {LATEST_BARS_SQL} b
GROUP BY ticker, date_trunc('month', date)
"""

_CLOSES_SQL = f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(name) AS name,
       first(close ORDER BY date, close) FILTER (WHERE close IS NOT NULL) AS first_close,
       first(close ORDER BY date DESC, close) FILTER (WHERE close IS NOT NULL) AS last_close
FROM ({QUOTES_SQL}) q GROUP BY ticker, year(date)
"""

# A streak starts in a rising year after one that did not rise, and ends before the next such year.
RISING_YEAR_STREAKS_SQL = f"""
WITH r AS (SELECT * FROM ({_CLOSES_SQL}) c WHERE (last_close - first_close) / nullif(first_close, 0) > 0),
     s AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM r p WHERE p.ticker = r.ticker AND p.year = r.year - 1)),
     e AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM r n WHERE n.ticker = r.ticker AND n.year = r.year + 1))
SELECT s.ticker, s.name, s.year AS first_year, e.year AS last_year, e.year - s.year + 1 AS year_count,
       (e.last_close - s.first_close) / nullif(s.first_close, 0) * 100 AS total_change
FROM s JOIN e ON e.ticker = s.ticker
 AND e.year = (SELECT min(x.year) FROM e x WHERE x.ticker = s.ticker AND x.year >= s.year)
WHERE e.year - s.year >= 2
"""

INDUSTRY_COMPANY_RANKING_SQL = f"""
WITH v AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, coalesce(sum(volume), 0) AS traded,
         CASE WHEN min(sector) = '' THEN 'N/A' ELSE min(sector) END AS sector, min(industry) AS industry
  FROM ({QUOTES_SQL}) q GROUP BY ticker, year(date)
), c AS (SELECT * FROM v JOIN ({TICKER_YEAR_STATS_SQL}) t USING (ticker, year))
SELECT sector, industry, year, ticker, name, percentage_change,
       CASE WHEN percentage_change IS NOT NULL THEN 1 + (
         SELECT count(*) FROM c p WHERE p.sector = c.sector AND p.industry = c.industry AND p.year = c.year
          AND p.percentage_change > c.percentage_change) END AS change_rank,
       avg(percentage_change) OVER (PARTITION BY sector, industry, year) AS industry_mean_change,
       traded / nullif(sum(traded) OVER (PARTITION BY sector, industry, year), 0) AS volume_share
FROM c
"""
