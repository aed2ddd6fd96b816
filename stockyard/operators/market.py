"""The market as a whole: daily breadth, industry price indexes and the momentum rule.

Prices are adjusted closes, which splits and dividends do not move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import normalize_category
from stockyard.operators.cleaning import latest_price_per_day
from stockyard.operators.history import MONTHLY_PRICE_BARS_SQL, monthly_price_bars
from stockyard.operators.prepare import LATEST_BARS_SQL, join_all_bars, quotes_sql
from stockyard.operators.ranking import positions_within
from stockyard.operators.series import BARS_PER_RANGE, in_ranges

# A new high or low is measured against the prices of the 52 weeks before.
YEAR_DAYS = 364
INDEX_START = 100
WINNING_SHARE = 10  # one candidate in so many


def daily_market_breadth(prices: DataFrame, stocks: DataFrame, bars_per_range: int = BARS_PER_RANGE) -> DataFrame:
    """Per exchange and day: stocks traded, risen, fallen and unchanged, and those at a new 52-week high or low.

    The latest version of each day counts, days without a price do not.  A stock
    is compared with its bar before, however old.  It can reach a new high or low
    once its first bar is 52 weeks old, if it traded within them.
    """
    days = latest_price_per_day(prices, ["adj_close"]).where(F.col("adj_close").isNotNull()).withColumnRenamed("adj_close", "price")
    # A ticker has at most one bar a day, so this many bars reach back 52 weeks.
    rows = in_ranges(days, YEAR_DAYS, bars_per_range)
    series = Window.partitionBy("ticker", "range").orderBy(F.unix_date("date"))
    year = series.rangeBetween(-YEAR_DAYS, -1)
    compared = rows.select(
        "*",
        F.lag("price").over(series).alias("previous"),
        F.max("price").over(year).alias("highest"),
        F.min("price").over(year).alias("lowest"),
        # Whatever follows the first range has at least 52 weeks of bars before it.
        ((F.col("range") > 0) | (F.datediff("date", F.first("date").over(series)) >= YEAR_DAYS)).alias("aged"),
    ).where(~F.col("lent"))
    return join_all_bars(compared, stocks, witness="date", columns=["exchange"]).groupBy("exchange", "date").agg(
        F.count(F.lit(1)).alias("traded"),
        F.count_if(F.col("price") > F.col("previous")).alias("advances"),
        F.count_if(F.col("price") < F.col("previous")).alias("declines"),
        F.count_if(F.col("price") == F.col("previous")).alias("unchanged"),
        F.count_if(F.col("aged") & (F.col("price") > F.col("highest"))).alias("new_highs"),
        F.count_if(F.col("aged") & (F.col("price") < F.col("lowest"))).alias("new_lows"),
    )


def industry_price_index(prices: DataFrame, stocks: DataFrame, bars_per_range: int = BARS_PER_RANGE) -> DataFrame:
    """A daily index per industry in which every company weighs the same; it starts from 100.

    A company's return compares its price with that of its bar before.  The window
    over an industry sees one row a day, never its companies' bars.
    """
    days = latest_price_per_day(prices).where(F.col("adj_close") > 0).select("ticker", "date", "adj_close")
    before = F.lag("adj_close").over(Window.partitionBy("ticker", "range").orderBy("position"))
    moved = in_ranges(days, 1, bars_per_range).withColumn("return", F.col("adj_close") / before - 1).where("NOT lent AND return IS NOT NULL")
    industries = join_all_bars(moved, stocks, witness="date", columns=["sector", "industry"]).groupBy(
        normalize_category("sector").alias("sector"), normalize_category("industry").alias("industry"), "date"
    )
    returns = industries.agg(F.count("return").alias("member_count"), F.avg("return").alias("daily_return"))
    so_far = Window.partitionBy("sector", "industry").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return returns.withColumn("index_level", INDEX_START * F.product(1 + F.col("daily_return")).over(so_far))


def momentum_backtest(prices: DataFrame) -> DataFrame:
    """Monthly returns of the tenth of stocks that rose most over the past year, against those of all.

    A month's stocks are chosen by their prices 1 and 13 months before it, so
    nothing that was unknown then decides.  A stock without a price in the month
    itself returns 0.
    """
    monthly = monthly_price_bars(prices).where(F.col("adj_close") > 0)
    priced = monthly.select("ticker", (F.year("month") * 12 + F.month("month")).alias("number"), F.col("adj_close").alias("price"))
    by_month = Window.partitionBy("ticker").orderBy("number")

    def price_after(months: int):
        return F.first("price").over(by_month.rangeBetween(months, months))

    chosen = priced.select(
        "ticker",
        (F.col("number") + 1).alias("number"),
        (F.col("price") / price_after(-12)).alias("past_change"),
        F.coalesce(price_after(1) / F.col("price") - 1, F.lit(0.0)).alias("return"),
    ).where(F.col("past_change").isNotNull())
    candidates = chosen.join(priced.select("number").distinct(), "number", "left_semi")
    # Positions come from a range shuffle, so a month with very many stocks uses several tasks.
    placed = positions_within(candidates, ["number"], [F.desc("past_change"), F.asc("ticker")])
    sizes = placed.groupBy("number").agg(F.ceil(F.count(F.lit(1)) / WINNING_SHARE).alias("winners"))
    won = F.when(F.col("position") <= F.col("winners"), F.col("return"))
    months = placed.join(F.broadcast(sizes), "number").groupBy("number").agg(
        F.count(F.lit(1)).alias("candidate_count"),
        F.count(won).alias("winner_count"),
        F.avg(won).alias("winner_return"),
        F.avg("return").alias("market_return"),
    )
    # One row a month, so a single task can follow them all.
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        F.make_date(F.floor((F.col("number") - 1) / 12).cast("int"), (F.col("number") - 1) % 12 + 1, F.lit(1)).alias("month"),
        "candidate_count",
        "winner_count",
        "winner_return",
        "market_return",
        F.product(1 + F.col("winner_return")).over(so_far).alias("winner_value"),
        F.product(1 + F.col("market_return")).over(so_far).alias("market_value"),
    )


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare.
DAILY_MARKET_BREADTH_SQL = f"""
WITH p AS (SELECT ticker, exchange, date, adj_close AS price FROM ({quotes_sql(LATEST_BARS_SQL)}) q WHERE adj_close IS NOT NULL),
     w AS (
  SELECT *, lag(price) OVER s AS previous, min(date) OVER (PARTITION BY ticker) AS first_date,
         max(price) OVER y AS highest, min(price) OVER y AS lowest
  FROM p WINDOW s AS (PARTITION BY ticker ORDER BY date),
    y AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT exchange, date, count(*) AS traded, count(*) FILTER (WHERE price > previous) AS advances,
       count(*) FILTER (WHERE price < previous) AS declines, count(*) FILTER (WHERE price = previous) AS unchanged,
       count(*) FILTER (WHERE price > highest AND date - first_date >= 364) AS new_highs,
       count(*) FILTER (WHERE price < lowest AND date - first_date >= 364) AS new_lows
FROM w GROUP BY exchange, date
"""

INDUSTRY_PRICE_INDEX_SQL = f"""
WITH r AS (
  SELECT CASE WHEN sector = '' THEN 'N/A' ELSE sector END AS sector, CASE WHEN industry = '' THEN 'N/A' ELSE industry END AS industry,
         date, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS move
  FROM ({quotes_sql(LATEST_BARS_SQL)}) q WHERE adj_close > 0
), d AS (
  SELECT sector, industry, date, count(*) AS member_count, avg(move) AS daily_return
  FROM r WHERE move IS NOT NULL GROUP BY sector, industry, date
)
SELECT *, 100 * exp(sum(ln(1 + daily_return)) OVER (PARTITION BY sector, industry ORDER BY date)) AS index_level FROM d
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH b AS (SELECT ticker, month, adj_close AS price FROM ({MONTHLY_PRICE_BARS_SQL}) m WHERE adj_close > 0),
     c AS (
  SELECT m.month, r.ticker, r.price / p.price AS past_change, coalesce(n.price / r.price - 1, 0) AS move
  FROM (SELECT DISTINCT month FROM b) m
  JOIN b r ON r.month = m.month - INTERVAL 1 MONTH
  JOIN b p ON p.ticker = r.ticker AND p.month = m.month - INTERVAL 13 MONTH
  LEFT JOIN b n ON n.ticker = r.ticker AND n.month = m.month
), k AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY past_change DESC, ticker) AS place,
         count(*) OVER (PARTITION BY month) AS size
  FROM c
), t AS (
  SELECT month, count(*) AS candidate_count, count(*) FILTER (WHERE place <= (size + 9) // 10) AS winner_count,
         avg(move) FILTER (WHERE place <= (size + 9) // 10) AS winner_return, avg(move) AS market_return
  FROM k GROUP BY month
)
SELECT *, exp(sum(ln(1 + winner_return)) OVER (ORDER BY month)) AS winner_value,
       exp(sum(ln(1 + market_return)) OVER (ORDER BY month)) AS market_value
FROM t
"""
