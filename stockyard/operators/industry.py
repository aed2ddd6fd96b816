"""Yearly reports per sector and industry, and their daily leaders.

The bars are first reduced to one row per ``(ticker, year)`` with every
partial measure the reports need (sums, best single-day gain, peak
single-day volume, first-row gain).  Only that reduced table is joined to the
companies and re-aggregated per industry.  Sums and maxima compose exactly
across the two levels, and a leader is a ticker, so "the ticker of a row
reaching the maximum, the smallest on ties" is the smallest ticker whose own
maximum reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import daily_gain, normalize_category, pct_change, round_half_even, year_of
from stockyard.operators.prepare import enrich
from stockyard.schema import INDUSTRY_YEAR_REPORT_BY_EXCHANGE

INDUSTRY_KEYS = ["sector", "industry", "year"]


def _leader(value: str) -> Column:
    """Ticker with the greatest ``value``; the smallest ticker on ties; NULL without candidate."""
    v = F.col(value)
    return F.min_by("ticker", F.when(v.isNotNull(), F.struct(-v, F.col("ticker"))))


def ticker_year_trading(rows: DataFrame, extra_keys=()) -> DataFrame:
    """Per ``(extra_keys..., ticker, year)``: partial measures of the industry reports.

    ``first_gain`` is the gain of the row first by date, then close, then
    open, NULLs first.
    """
    gain = daily_gain("open", "close")
    return rows.groupBy(*extra_keys, "ticker", year_of("date").alias("year")).agg(
        F.sum("open").alias("sum_open"),
        F.sum("close").alias("sum_close"),
        F.sum("volume").alias("sum_volume"),
        F.count(F.lit(1)).alias("rows"),
        F.max(gain).alias("best_gain"),
        F.max("volume").alias("peak_volume"),
        F.min_by(gain, F.struct("date", "close", "open")).alias("first_gain"),
    )


def industry_partials(prices: DataFrame, stocks: DataFrame, extra=()) -> DataFrame:
    """Ticker-year partial measures tagged with the normalized sector and industry, and ``extra`` company columns."""
    partial = enrich(ticker_year_trading(prices), stocks, witness="year", columns=["sector", "industry", *extra])
    return partial.withColumns(
        {"sector": normalize_category("sector"), "industry": normalize_category("industry")}
    )


def partials_from_quotes(quotes: DataFrame) -> DataFrame:
    """Partial measures of quotes rows that already carry sector and industry."""
    rows = quotes.withColumns({"sector": normalize_category("sector"), "industry": normalize_category("industry")})
    return ticker_year_trading(rows, extra_keys=("sector", "industry"))


def industry_year_stats(partials: DataFrame, extra_keys=()) -> DataFrame:
    """Per sector, industry and year (and ``extra_keys``): sums, change and daily leaders (unordered)."""
    return partials.groupBy(*extra_keys, *INDUSTRY_KEYS).agg(
        F.sum("sum_open").alias("total_open"),
        F.sum("sum_close").alias("total_close"),
        F.sum("sum_volume").alias("total_volume"),
        F.sum("rows").alias("row_count"),
        F.max("best_gain").alias("max_percentage"),
        _leader("best_gain").alias("max_ticker_percentage"),
        F.max("peak_volume").alias("max_volume"),
        _leader("peak_volume").alias("max_ticker_volume"),
    ).withColumn("percentage", pct_change("total_open", "total_close"))


def order_report(report: DataFrame) -> DataFrame:
    """Best industry change first (NULL last), then sector, industry and year."""
    return report.orderBy(F.desc_nulls_last("percentage"), *INDUSTRY_KEYS)


def _report(stats: DataFrame) -> DataFrame:
    return order_report(
        stats.select(
            *INDUSTRY_KEYS,
            "percentage",
            "max_percentage",
            "max_ticker_percentage",
            "max_volume",
            "max_ticker_volume",
        )
    )


def industry_year_report(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Industry change from summed opens to summed closes, with daily leaders; best change first."""
    return _report(industry_year_stats(industry_partials(prices, stocks)))


def industry_year_report_from_quotes(quotes: DataFrame) -> DataFrame:
    """``industry_year_report`` over rows that already carry the company columns."""
    return _report(industry_year_stats(partials_from_quotes(quotes)))


def order_report_by_exchange(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc_nulls_last("percentage"), *INDUSTRY_KEYS, "exchange")


def industry_year_report_by_exchange(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """``industry_year_report`` with the listings of each exchange apart."""
    stats = industry_year_stats(industry_partials(prices, stocks, extra=["exchange"]), extra_keys=["exchange"])
    return order_report_by_exchange(stats.select(*INDUSTRY_YEAR_REPORT_BY_EXCHANGE.fieldNames()))


def industry_year_leaders(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Daily leaders per industry-year, ordered by year, then best gain."""
    stats = industry_year_stats(industry_partials(prices, stocks))
    return stats.select(
        *INDUSTRY_KEYS, "max_percentage", "max_ticker_percentage", "max_volume", "max_ticker_volume"
    ).orderBy("year", F.desc_nulls_last("max_percentage"), "sector", "industry")


def industry_year_totals(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Sums of opens, closes and volumes and the number of rows per industry-year."""
    stats = industry_year_stats(industry_partials(prices, stocks))
    return stats.select(*INDUSTRY_KEYS, "total_open", "total_close", "total_volume", "row_count")


def ticker_year_activity(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per industry, year and ticker: total volume and the rounded gain of the first row."""
    return industry_partials(prices, stocks).select(
        *INDUSTRY_KEYS,
        "ticker",
        F.col("sum_volume").alias("total_volume"),
        round_half_even("first_gain", 2).alias("first_gain"),
    )


def all_years_leaders(activity: DataFrame) -> DataFrame:
    """Per sector and industry over all years: best first-row gain and largest ticker-year volume."""
    return activity.groupBy("sector", "industry").agg(
        _leader("first_gain").alias("max_ticker_percentage"),
        F.max("first_gain").alias("max_percentage"),
        _leader("total_volume").alias("max_ticker_volume"),
        F.max("total_volume").alias("max_volume"),
    )


def industry_all_years_leaders(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    return all_years_leaders(ticker_year_activity(prices, stocks))


def industry_report_all_years(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Rounded yearly industry change with the industry's all-years leaders on every row.

    One aggregation per industry-year carries both the yearly change and that
    year's best ticker-year (by rounded first-row gain and by total volume);
    the all-years leader is the best of those yearly bests, found by a
    window over each industry's few yearly rows.  The smallest ticker
    reaching the all-years maximum is the smallest of the yearly winners
    reaching it, so ties resolve as over all ticker-years.
    """
    partials = industry_partials(prices, stocks).withColumn("first_gain", round_half_even("first_gain", 2))
    yearly = partials.groupBy(*INDUSTRY_KEYS).agg(
        F.sum("sum_open").alias("total_open"),
        F.sum("sum_close").alias("total_close"),
        F.max("first_gain").alias("year_gain"),
        _leader("first_gain").alias("year_gain_ticker"),
        F.max("sum_volume").alias("year_volume"),
        _leader("sum_volume").alias("year_volume_ticker"),
    )
    industry_window = Window.partitionBy("sector", "industry")

    def best(value: str, ticker: str) -> Column:
        v = F.col(value)
        return F.min_by(ticker, F.when(v.isNotNull(), F.struct(-v, F.col(ticker)))).over(industry_window)

    return yearly.select(
        *INDUSTRY_KEYS,
        round_half_even(pct_change("total_open", "total_close"), 2).alias("percentage"),
        best("year_gain", "year_gain_ticker").alias("max_ticker_percentage"),
        F.max("year_gain").over(industry_window).alias("max_percentage"),
        best("year_volume", "year_volume_ticker").alias("max_ticker_volume"),
        F.max("year_volume").over(industry_window).alias("max_volume"),
    ).orderBy("sector", "industry", F.desc_nulls_last("percentage"), "year")


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare.
def _industry_rows_sql(quotes: str | None = None) -> str:
    from stockyard.operators.prepare import QUOTES_SQL

    quotes = quotes or QUOTES_SQL
    return f"""
SELECT CASE WHEN sector IN ('', 'N/A') OR sector IS NULL THEN 'N/A' ELSE sector END AS sector,
       CASE WHEN industry IN ('', 'N/A') OR industry IS NULL THEN 'N/A' ELSE industry END AS industry,
       CAST(year(date) AS INTEGER) AS year, ticker, date, open, close, volume,
       (close - open) / nullif(open, 0) * 100 AS gain
FROM ({quotes}) q
"""


def _industry_stats_sql(quotes: str | None = None) -> str:
    return f"""
SELECT sector, industry, year,
       sum(open) AS total_open, sum(close) AS total_close, sum(volume) AS total_volume,
       count(*) AS row_count,
       (sum(close) - sum(open)) / nullif(sum(open), 0) * 100 AS percentage,
       max(gain) AS max_percentage,
       first(ticker ORDER BY gain DESC, ticker) FILTER (WHERE gain IS NOT NULL) AS max_ticker_percentage,
       max(volume) AS max_volume,
       first(ticker ORDER BY volume DESC, ticker) FILTER (WHERE volume IS NOT NULL) AS max_ticker_volume
FROM ({_industry_rows_sql(quotes)}) r
GROUP BY sector, industry, year
"""


def _industry_report_sql(quotes: str | None = None) -> str:
    return f"""
SELECT sector, industry, year, percentage, max_percentage, max_ticker_percentage, max_volume, max_ticker_volume
FROM ({_industry_stats_sql(quotes)}) s
ORDER BY percentage DESC NULLS LAST, sector, industry, year
"""


def _by_exchange_sql() -> str:
    from stockyard.operators.prepare import QUOTES_SQL

    parts = [
        f"SELECT '{name}' AS exchange, * FROM ({_industry_report_sql(f'SELECT * FROM ({QUOTES_SQL}) e WHERE exchange = {name!r}')}) r"
        for name in ("NYSE", "NASDAQ")
    ]
    return " UNION ALL ".join(parts) + " ORDER BY percentage DESC NULLS LAST, sector, industry, year, exchange"


INDUSTRY_YEAR_REPORT_BY_EXCHANGE_SQL = _by_exchange_sql()


def _variants():
    from stockyard.operators.prepare import LATEST_BARS_SQL, quotes_sql
    from stockyard.sources.export import PARSE_QUOTE_LINES_SQL

    return (
        _industry_report_sql(quotes_sql(LATEST_BARS_SQL)),
        _industry_report_sql(f"SELECT * FROM ({PARSE_QUOTE_LINES_SQL}) x"),
    )


INDUSTRY_YEAR_STATS_SQL = _industry_stats_sql()
INDUSTRY_YEAR_REPORT_SQL = _industry_report_sql()
INDUSTRY_YEAR_REPORT_LATEST_SQL, INDUSTRY_YEAR_REPORT_FROM_EXPORT_SQL = _variants()

DISTINCT_TICKERS_PER_INDUSTRY_YEAR_SQL = f"""
SELECT sector, industry, year, count(DISTINCT ticker) AS tickers
FROM ({_industry_rows_sql()}) r
GROUP BY sector, industry, year
"""

INDUSTRY_YEAR_LEADERS_SQL = f"""
SELECT sector, industry, year, max_percentage, max_ticker_percentage, max_volume, max_ticker_volume
FROM ({INDUSTRY_YEAR_STATS_SQL}) s
ORDER BY year, max_percentage DESC NULLS LAST, sector, industry
"""

INDUSTRY_YEAR_TOTALS_SQL = f"""
SELECT sector, industry, year, total_open, total_close, total_volume, row_count
FROM ({INDUSTRY_YEAR_STATS_SQL}) s
"""

TICKER_YEAR_ACTIVITY_SQL = f"""
SELECT sector, industry, year, ticker, sum(volume) AS total_volume,
       round_even(first(gain ORDER BY date NULLS FIRST, close NULLS FIRST, open NULLS FIRST), 2) AS first_gain
FROM ({_industry_rows_sql()}) r
GROUP BY sector, industry, year, ticker
"""

INDUSTRY_ALL_YEARS_LEADERS_SQL = f"""
SELECT sector, industry,
       first(ticker ORDER BY first_gain DESC, ticker) FILTER (WHERE first_gain IS NOT NULL) AS max_ticker_percentage,
       max(first_gain) AS max_percentage,
       first(ticker ORDER BY total_volume DESC, ticker) FILTER (WHERE total_volume IS NOT NULL) AS max_ticker_volume,
       max(total_volume) AS max_volume
FROM ({TICKER_YEAR_ACTIVITY_SQL}) a
GROUP BY sector, industry
"""

INDUSTRY_REPORT_ALL_YEARS_SQL = f"""
SELECT s.sector, s.industry, s.year, round_even(s.percentage, 2) AS percentage,
       l.max_ticker_percentage, l.max_percentage, l.max_ticker_volume, l.max_volume
FROM ({INDUSTRY_YEAR_STATS_SQL}) s
JOIN ({INDUSTRY_ALL_YEARS_LEADERS_SQL}) l USING (sector, industry)
ORDER BY s.sector, s.industry, round_even(s.percentage, 2) DESC NULLS LAST, s.year
"""
