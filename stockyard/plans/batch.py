"""Batch queries over a folder of raw tables.

Each function takes ``(spark, folder)`` and reads the raw Parquet tables
under ``folder`` with their declared schemas.  Where the result is a
delivered output (a report folder, a table, a quarantine), the function runs
the job from ``stockyard.plans.jobs`` into a fresh folder under the shared
checkpoint folder and returns what was written, read back; otherwise it
returns the DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.cli import submit
from stockyard.operators import approx, as_published, augment, cleaning, history, industry, market, prepare, ranking, series, ticker_year
from stockyard.plans import jobs
from stockyard.session import stored, work_path
from stockyard.sources import export, sinks
from stockyard.sources.tables import read_prices, read_quote_lines, read_stocks

# Synthetic rows added per source row by the augmented (scale) workloads.
AUGMENT_FACTOR = 1
AUGMENT_SEED = 20180824


def _raw(spark: SparkSession, folder: str):
    return read_prices(spark, folder), read_stocks(spark, folder)


def prepare_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, join and write the quotes table; the written table read back."""
    return jobs.run_prepare_quotes(spark, folder, work_path(spark, "quotes"))


def listed_companies_with_prices(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return prepare.listed_companies_with_prices(stocks, prices)


def duplicate_company_tickers(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return prepare.duplicate_company_tickers(stocks, prices)


def unmatched_price_tickers(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return prepare.unmatched_price_tickers(prices, stocks)


def companies_without_prices(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return prepare.companies_without_prices(stocks, prices)


def normalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.normalize_categories(read_stocks(spark, folder))


def clean_company_names(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.clean_company_names(read_stocks(spark, folder))


def prepare_quotes_audit(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return prepare.prepare_audit(prices, stocks)


def ticker_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker-year report, written as headerless CSV and read back."""
    return jobs.run_ticker_year_report(spark, folder, work_path(spark, "ticker-year"))


def ticker_year_stats_arrival(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return ticker_year.ticker_year_stats_arrival(prices, stocks)


def ticker_year_stats_range(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return ticker_year.ticker_year_stats_range(prices, stocks)


def ticker_year_stats_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """The rounded ticker-year report, also written as tab-separated lines."""
    return jobs.run_ticker_year_report_rounded(spark, folder, work_path(spark, "ticker-year-rounded"))


def ticker_year_stats_two_places(spark: SparkSession, folder: str) -> DataFrame:
    """The two-place ticker-year report, also written as formatted text lines."""
    return jobs.run_ticker_year_report_two_places(spark, folder, work_path(spark, "ticker-year-two-places"))


def compare_ticker_year_variants(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return ticker_year.compare_ticker_year_variants(prices, stocks)


def industry_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """The industry-year report, ordered, written as headerless CSV and read back."""
    return jobs.run_industry_year_report(spark, folder, work_path(spark, "industry-year"))


def industry_year_report_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """The industry-year report with NYSE and NASDAQ listings apart, written as headerless CSV and read back."""
    return jobs.run_industry_year_report_by_exchange(spark, folder, work_path(spark, "industry-year-exchange"))


def industry_year_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The daily leaders report, also written as formatted text lines."""
    return jobs.run_industry_year_leaders(spark, folder, work_path(spark, "industry-leaders"))


def industry_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return industry.industry_year_totals(prices, stocks)


def ticker_year_activity(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return industry.ticker_year_activity(prices, stocks)


def industry_all_years_leaders(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return industry.industry_all_years_leaders(prices, stocks)


def industry_report_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The all-years industry report, also written as tab-separated lines."""
    return jobs.run_industry_report_all_years(spark, folder, work_path(spark, "industry-all-years"))


def dedupe_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_price_rows(read_prices(spark, folder))


def ticker_year_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Feed coverage per ticker and year: weekdays in the covered span without a bar."""
    return cleaning.ticker_year_missing_days(read_prices(spark, folder))


def latest_price_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.latest_price_per_day(read_prices(spark, folder))


def invalid_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bars failing validity checks, written to a quarantine table and read back."""
    return jobs.run_invalid_price_rows(spark, folder, work_path(spark, "invalid-bars"))


def ticker_year_stats_latest(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return ticker_year.ticker_year_stats(cleaning.latest_price_per_day(prices), stocks)


def industry_year_report_latest(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return industry.industry_year_report(cleaning.latest_price_per_day(prices), stocks)


def ticker_year_stats_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker-year report over on-time bars, written and read back; the late count stands beside it."""
    output = work_path(spark, "ticker-year-on-time")
    return jobs.run_ticker_year_report_on_time(spark, folder, f"{output}/report", f"{output}/late_bars")[0]


def approx_distinct_tickers_per_industry_year(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return approx.distinct_tickers_per_industry_year(prices, stocks)


def approx_median_daily_gain_per_industry_year(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return approx.median_daily_gain_per_industry_year(prices, stocks)


def approx_volume_quartiles_per_ticker_year(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return approx.volume_quartiles_per_ticker_year(prices, stocks)


def rank_daily_gains(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return ranking.rank_daily_gains(prices, stocks)


def rank_daily_volumes(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return ranking.rank_daily_volumes(prices, stocks)


def industry_year_report_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The industry-year report rebuilt from each group's top daily rows (a cross-check)."""
    prices, stocks = _raw(spark, folder)
    return ranking.industry_year_report_ranked(prices, stocks)


def monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    return history.monthly_price_bars(read_prices(spark, folder))


def rising_year_streaks(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return history.rising_year_streaks(prices, stocks)


def industry_company_ranking(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return history.industry_company_ranking(prices, stocks)


def moving_average_crossings(spark: SparkSession, folder: str) -> DataFrame:
    return series.moving_average_crossings(read_prices(spark, folder))


def ticker_year_report_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker-year report as it stood on every 1 February."""
    prices, stocks = _raw(spark, folder)
    return as_published.ticker_year_report_as_published(prices, stocks)


def ticker_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return series.ticker_risk_report(prices, stocks)


def daily_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return market.daily_market_breadth(prices, stocks)


def industry_price_index(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return market.industry_price_index(prices, stocks)


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return market.momentum_backtest(read_prices(spark, folder))


# ------------------------------------------------------------------ export

def parse_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    return export.parse_quote_lines(read_quote_lines(spark, folder))


def quarantine_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed export lines with their reason, written to a quarantine table and read back."""
    path = work_path(spark, "quarantine")
    sinks.write_parquet(export.quarantine_quote_lines(read_quote_lines(spark, folder)), path)
    return sinks.read_committed_parquet(spark, path)


def check_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    return export.check_export_headers(read_quote_lines(spark, folder))


def parse_quote_lines_strict(spark: SparkSession, folder: str) -> DataFrame:
    return export.parse_quote_lines_strict(read_quote_lines(spark, folder))


def dedupe_parsed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return export.dedupe_parsed_quotes(read_quote_lines(spark, folder))


def read_quote_export_inferred(spark: SparkSession, folder: str) -> DataFrame:
    return export.read_export_inferred(spark, read_quote_lines(spark, folder), work_path(spark, "export-text"))


def load_quote_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export into a declared quotes table (created once per session)."""
    table = "stockyard_export_quotes"
    location = work_path(spark, "export-table")
    return jobs.run_load_quote_table(spark, folder, table, location, work_path(spark, "export-quarantine"))


def ticker_year_report_from_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_ticker_year_report_from_export(
        spark, folder, work_path(spark, "export-ticker-year"), work_path(spark, "export-quarantine")
    )


def industry_year_report_from_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_industry_year_report_from_export(
        spark, folder, work_path(spark, "export-industry-year"), work_path(spark, "export-quarantine")
    )


def ticker_year_arrival_and_range_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export's ticker-year report by arrival and by range, each written to its own folder."""
    output = work_path(spark, "export-arrival-and-range")
    return jobs.run_ticker_year_arrival_and_range_from_export(spark, folder, output, f"{output}/quarantine")


def augment_quotes_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export's quotes rows plus as many synthetic ones fitted to them."""
    output = work_path(spark, "augmented-export")
    parts = (f"{output}/{name}" for name in ("combined", "synthetic", "quarantine"))
    return jobs.run_augment_export(spark, folder, None, AUGMENT_SEED, *parts, factor=AUGMENT_FACTOR)


def reconcile_export_with_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The export's days and prices against the feed's, per ticker and year; differing days are written beside the report."""
    output = work_path(spark, "reconciled-export")
    return jobs.run_reconcile_export(spark, folder, *(f"{output}/{name}" for name in ("report", "differences", "quarantine")))


def export_quotes_csv(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_export_quotes_csv(spark, folder, work_path(spark, "quotes-csv"))


# The mean gain from open to close on each day of the week (0 is Monday), per exchange.
WEEKDAY_GAINS_SQL = """
SELECT exchange, weekday(date) AS weekday, count(*) AS bars,
       avg((close - open) / nullif(open, 0)) * 100 AS mean_gain
FROM quotes
GROUP BY exchange, weekday(date)
"""


def sql_over_quotes(spark: SparkSession, folder: str, statement: str = WEEKDAY_GAINS_SQL) -> DataFrame:
    """The result of a user's SQL statement over the view ``quotes``, written as a table and read back."""
    return jobs.run_sql_over_quotes(spark, folder, statement, work_path(spark, "sql-over-quotes"))


# -------------------------------------------------------------- generation

def quote_column_moments(spark: SparkSession, folder: str) -> DataFrame:
    prices, stocks = _raw(spark, folder)
    return augment.column_moments(prepare.prepare_quotes(prices, stocks))


def _quotes_and_fit(spark: SparkSession, folder: str):
    """Quotes, stored once, their fit (one aggregate pass) and a synthetic size growing with them."""
    prices, stocks = _raw(spark, folder)
    quotes = stored(prepare.prepare_quotes(prices, stocks), work_path(spark, "quotes"))
    fit = augment.fit_source(quotes)
    return quotes, fit, max(1, AUGMENT_FACTOR * fit.total)


def gaussian_numeric_draws(spark: SparkSession, folder: str) -> DataFrame:
    """As many Gaussian rows as there are quotes rows."""
    quotes, fit, n = _quotes_and_fit(spark, folder)
    return augment.gaussian_numeric_draws(quotes, n, AUGMENT_SEED, fit)


def bootstrap_categorical_rows(spark: SparkSession, folder: str) -> DataFrame:
    """As many resampled categorical tuples as there are quotes rows."""
    quotes, fit, n = _quotes_and_fit(spark, folder)
    return augment.bootstrap_categorical_rows(quotes, n, AUGMENT_SEED, fit.total)


def synthesize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic quotes rows as there are real ones, written as their own table."""
    quotes, fit, n = _quotes_and_fit(spark, folder)
    path = work_path(spark, "synthetic-quotes")
    sinks.write_parquet(augment.synthesize_quotes(quotes, n, AUGMENT_SEED, fit), path)
    return sinks.read_committed_parquet(spark, path)


def augment_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The quotes plus as many synthetic rows; combined CSV and synthetic table written."""
    return jobs.run_augment_quotes(
        spark, folder, None, AUGMENT_SEED, work_path(spark, "augmented-csv"), work_path(spark, "augmented-synthetic"),
        factor=AUGMENT_FACTOR,
    )


def augmented_ticker_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker-year report over the quotes doubled with synthetic rows."""
    quotes, fit, n = _quotes_and_fit(spark, folder)
    return ticker_year.ticker_year_stats_from_quotes(augment.augment_quotes(quotes, n, AUGMENT_SEED, fit))


def augmented_industry_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """The industry-year report over the quotes doubled with synthetic rows."""
    quotes, fit, n = _quotes_and_fit(spark, folder)
    return industry.industry_year_report_from_quotes(augment.augment_quotes(quotes, n, AUGMENT_SEED, fit))


def submit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The command-line entry run in-process for the industry-year report."""
    return submit(spark, ["industry_year_report", "--input", folder, "--output", work_path(spark, "submitted")])
