"""Yearly statistics per ticker: price range, mean volume and percent change.

All variants share one aggregation, grouped by ``(ticker, year)`` directly on
the bars, before the company join: map-side partial aggregation collapses a
hot ticker inside each task, and the join then touches one row per
ticker-year instead of every bar.  Because each ticker has exactly one
company listing (enforced by the join), the company name of a ticker-year is
the name every one of its quotes rows would carry, so joining after
aggregating gives the same report as aggregating the joined quotes.

Catalyst drops the aggregates a variant does not select, so sharing the
aggregation costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import pct_change, round_half_even, year_of
from stockyard.operators.prepare import enrich
from stockyard.session import stored

REPORT_COLUMNS = ["name", "ticker", "year", "low", "high", "average_volume", "percentage_change"]


def ticker_year_summary(rows: DataFrame, *, by_arrival: bool = False, with_name: bool = False, extra_keys=()) -> DataFrame:
    """Per ``(extra_keys..., ticker, year)``: low, high, mean volume and the candidate closes.

    ``first_close`` is the close of the earliest-dated row with a close, the
    smallest close winning on that date; ``last_close`` is the latest-dated
    one, again the smallest on that date.  ``min_close``/``max_close`` give the
    range variant; with ``by_arrival`` the smallest- and largest-``seq`` closes
    give the arrival variant; with ``with_name`` the smallest name of the rows.
    """
    close = F.col("close")
    has_close = close.isNotNull()
    aggs = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.avg("volume").alias("average_volume"),
        F.sum("volume").alias("total_volume"),
        F.min_by(close, F.when(has_close, F.struct("date", close))).alias("first_close"),
        F.max_by(close, F.when(has_close, F.struct("date", -close))).alias("last_close"),
        F.min(close).alias("min_close"),
        F.max(close).alias("max_close"),
    ]
    if by_arrival:
        aggs += [
            F.min_by(close, F.when(has_close, F.col("seq"))).alias("arrival_first_close"),
            F.max_by(close, F.when(has_close, F.col("seq"))).alias("arrival_last_close"),
        ]
    if with_name:
        aggs.append(F.min("name").alias("name"))
    return rows.groupBy(*extra_keys, "ticker", year_of("date").alias("year")).agg(*aggs)


def _named_summary(prices: DataFrame, stocks: DataFrame, by_arrival: bool = False) -> DataFrame:
    summary = ticker_year_summary(prices, by_arrival=by_arrival)
    return enrich(summary, stocks, witness="year", columns=["name"])


def _report(summary: DataFrame, change) -> DataFrame:
    return summary.select(
        "name", "ticker", "year", "low", "high", "average_volume", change.alias("percentage_change")
    )


def ticker_year_stats(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Change from the earliest-dated close of the year to the latest-dated one."""
    return _report(_named_summary(prices, stocks), pct_change("first_close", "last_close"))


def ticker_year_stats_from_quotes(quotes: DataFrame) -> DataFrame:
    """``ticker_year_stats`` over rows that already carry the company name."""
    summary = ticker_year_summary(quotes, with_name=True)
    return _report(summary, pct_change("first_close", "last_close"))


def ticker_year_stats_arrival(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Change from the first-arrived close (smallest ``seq``) to the last-arrived one."""
    summary = _named_summary(prices, stocks, by_arrival=True)
    return _report(summary, pct_change("arrival_first_close", "arrival_last_close"))


def ticker_year_stats_range(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Change from the lowest close of the year to the highest."""
    return _report(_named_summary(prices, stocks), pct_change("min_close", "max_close"))


def arrival_and_range_from_quotes(quotes: DataFrame, path: str) -> dict[str, DataFrame]:
    """The ``arrival`` and the ``range`` report over exported quotes rows.

    Rows arrive in the order of their file, then line.  Both reports read one
    summary of the ticker-years, stored in the new folder ``path``.
    """
    ordered = quotes.withColumn("seq", F.struct("file", "line_no"))
    summary = stored(ticker_year_summary(ordered, by_arrival=True, with_name=True), path)
    changes = {"arrival": pct_change("arrival_first_close", "arrival_last_close"), "range": pct_change("min_close", "max_close")}
    return {name: _report(summary, change) for name, change in changes.items()}


def ticker_year_stats_two_places(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """``ticker_year_stats`` with mean volume and change rounded to 2 places, half to even."""
    report = ticker_year_stats(prices, stocks)
    return report.withColumns(
        {
            "average_volume": round_half_even("average_volume", 2),
            "percentage_change": round_half_even("percentage_change", 2),
        }
    )


def ticker_year_stats_rounded(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Ticker first, one name per ticker, whole-number mean volume, two-place change.

    The name is the smallest over all of the ticker's years; with one listing
    per ticker that is the listing's name, so a window over the (small)
    report per ticker is enough and never touches the bars.
    """
    report = ticker_year_stats(prices, stocks)
    per_ticker = Window.partitionBy("ticker")
    return report.select(
        "ticker",
        F.min("name").over(per_ticker).alias("name"),
        "year",
        "low",
        "high",
        round_half_even("average_volume", 0).cast("bigint").alias("average_volume"),
        round_half_even("percentage_change", 2).alias("percentage_change"),
    )


def compare_ticker_year_variants(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Date, arrival and range definitions of the change side by side."""
    summary = _named_summary(prices, stocks, by_arrival=True)
    by_date = pct_change("first_close", "last_close")
    by_arrival = pct_change("arrival_first_close", "arrival_last_close")
    by_range = pct_change("min_close", "max_close")
    out = summary.select(
        "ticker",
        "year",
        by_date.alias("by_date"),
        by_arrival.alias("by_arrival"),
        by_range.alias("by_range"),
    )
    all_present = F.col("by_date").isNotNull() & F.col("by_arrival").isNotNull() & F.col("by_range").isNotNull()
    same = (F.col("by_date") == F.col("by_arrival")) & (F.col("by_date") == F.col("by_range"))
    return out.withColumn("differs", all_present & ~same)


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare.
def _ticker_year_sql(change: str, extra: str = "", quotes: str | None = None) -> str:
    from stockyard.operators.prepare import QUOTES_SQL

    quotes = quotes or QUOTES_SQL
    return f"""
WITH g AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(name) AS name,
         min(low) AS low, max(high) AS high, avg(volume) AS average_volume,
         first(close ORDER BY date, close) FILTER (WHERE close IS NOT NULL) AS first_close,
         first(close ORDER BY date DESC, close) FILTER (WHERE close IS NOT NULL) AS last_close,
         first(close ORDER BY seq) FILTER (WHERE close IS NOT NULL) AS arrival_first,
         first(close ORDER BY seq DESC) FILTER (WHERE close IS NOT NULL) AS arrival_last,
         min(close) AS min_close, max(close) AS max_close
  FROM ({quotes}) q
  GROUP BY ticker, year(date)
)
SELECT name, ticker, year, low, high, average_volume, {change} AS percentage_change {extra}
FROM g
"""


TICKER_YEAR_STATS_SQL = _ticker_year_sql("(last_close - first_close) / nullif(first_close, 0) * 100")
def _variant_sql(quotes: str) -> str:
    return _ticker_year_sql("(last_close - first_close) / nullif(first_close, 0) * 100", quotes=quotes)


def _latest_sql():
    from stockyard.operators.prepare import LATEST_BARS_SQL, ON_TIME_BARS_SQL, quotes_sql

    return (
        _variant_sql(quotes_sql(LATEST_BARS_SQL)),
        _variant_sql(quotes_sql(ON_TIME_BARS_SQL)),
    )


TICKER_YEAR_STATS_LATEST_SQL, TICKER_YEAR_STATS_ON_TIME_SQL = _latest_sql()


def _from_export_sql():
    from stockyard.sources.export import PARSE_QUOTE_LINES_SQL

    return _ticker_year_sql(
        "(last_close - first_close) / nullif(first_close, 0) * 100",
        quotes=f"SELECT *, NULL AS seq FROM ({PARSE_QUOTE_LINES_SQL}) x",
    )


TICKER_YEAR_REPORT_FROM_EXPORT_SQL = _from_export_sql()


def _arrival_and_range_from_export_sql():
    from stockyard.sources.export import PARSE_QUOTE_LINES_SQL

    quotes = f"SELECT *, row_number() OVER (ORDER BY file, line_no) AS seq FROM ({PARSE_QUOTE_LINES_SQL}) x"
    changes = {"arrival": "(arrival_last - arrival_first) / nullif(arrival_first, 0) * 100", "range": "(max_close - min_close) / nullif(min_close, 0) * 100"}
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS report, * FROM ({_ticker_year_sql(change, quotes=quotes)}) r" for name, change in changes.items())


TICKER_YEAR_ARRIVAL_AND_RANGE_FROM_EXPORT_SQL = _arrival_and_range_from_export_sql()
TICKER_YEAR_STATS_ARRIVAL_SQL = _ticker_year_sql("(arrival_last - arrival_first) / nullif(arrival_first, 0) * 100")
TICKER_YEAR_STATS_RANGE_SQL = _ticker_year_sql("(max_close - min_close) / nullif(min_close, 0) * 100")
TICKER_YEAR_STATS_TWO_PLACES_SQL = f"""
SELECT name, ticker, year, low, high, round_even(average_volume, 2) AS average_volume,
       round_even(percentage_change, 2) AS percentage_change
FROM ({TICKER_YEAR_STATS_SQL}) r
"""
TICKER_YEAR_STATS_ROUNDED_SQL = f"""
SELECT ticker, min(name) OVER (PARTITION BY ticker) AS name, year, low, high,
       CAST(round_even(average_volume, 0) AS BIGINT) AS average_volume,
       round_even(percentage_change, 2) AS percentage_change
FROM ({TICKER_YEAR_STATS_SQL}) r
"""
COMPARE_TICKER_YEAR_VARIANTS_SQL = f"""
SELECT ticker, year, by_date, by_arrival, by_range,
       CASE WHEN by_date IS NULL OR by_arrival IS NULL OR by_range IS NULL THEN false
            ELSE NOT (by_date = by_arrival AND by_date = by_range) END AS differs
FROM (
  SELECT d.ticker, d.year, d.percentage_change AS by_date, a.percentage_change AS by_arrival,
         r.percentage_change AS by_range
  FROM ({TICKER_YEAR_STATS_SQL}) d
  JOIN ({TICKER_YEAR_STATS_ARRIVAL_SQL}) a USING (ticker, year)
  JOIN ({TICKER_YEAR_STATS_RANGE_SQL}) r USING (ticker, year)
) x
"""
