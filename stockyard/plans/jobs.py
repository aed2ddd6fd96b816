"""Whole jobs: read the raw tables, compute, and write the result folder.

Each job writes through ``stockyard.sources.sinks`` (committed folders,
replaced on rerun) and returns its result: tables and CSV reports read back
from what was written, reports in text lines as the rows that were written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import augment, cleaning, industry, prepare, reconcile, ticker_year
from stockyard.schema import INDUSTRY_YEAR_REPORT, INDUSTRY_YEAR_REPORT_BY_EXCHANGE, QUOTE_COLUMNS, QUOTES, TICKER_YEAR_REPORT
from stockyard.session import ensure_checkpoint_dir, stored, work_folder
from stockyard.sources import export, files, sinks
from stockyard.sources.tables import read_prices, read_quote_lines, read_stocks

LOG = logging.getLogger("stockyard")

TICKER_YEAR_TEMPLATE = "%s\t%s\t%d\t%s\t%s\t%s\t%s"
INDUSTRY_LEADERS_TEMPLATE = "%s\t%s\t%d\t%s\t%s\t%s\t%s"


def _computed(report: DataFrame) -> DataFrame:
    """The report computed once, in its order, for writing it and for returning it."""
    ensure_checkpoint_dir(report.sparkSession)
    return report.checkpoint(eager=True)


def run_prepare_quotes(spark: SparkSession, folder: str, output: str, clean_names: bool = False) -> DataFrame:
    """Validate listings, then replace ``output`` with the quotes table (Parquet).

    The listing check runs before anything is written, so a failing run
    leaves an earlier table in place.
    """
    prices, stocks = read_prices(spark, folder), read_stocks(spark, folder)
    prepare.assert_single_listing(prices, stocks)
    sinks.write_parquet(prepare.prepare_quotes(prices, stocks, clean_names), output)
    return sinks.read_committed_parquet(spark, output)


def run_ticker_year_report(spark: SparkSession, folder: str, output: str, report_of=ticker_year.ticker_year_stats) -> DataFrame:
    """Replace ``output`` with the ticker-year report as headerless CSV.

    ``report_of`` chooses how the yearly change is taken: by date, by arrival or over the range.
    """
    report = report_of(read_prices(spark, folder), read_stocks(spark, folder))
    sinks.write_csv(report, output, header=False)
    return sinks.read_committed_csv(spark, output, TICKER_YEAR_REPORT, header=False)


def run_industry_year_report(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Replace ``output`` with the ordered industry-year report as headerless CSV.

    Rows are range-partitioned by the sort, so part files hold consecutive
    slices of the order.  A reader may pack files into splits in any order,
    so the report read back is sorted again (it is small: one row per
    industry-year).
    """
    report = industry.industry_year_report(read_prices(spark, folder), read_stocks(spark, folder))
    sinks.write_csv(report, output, header=False)
    return industry.order_report(sinks.read_committed_csv(spark, output, INDUSTRY_YEAR_REPORT, header=False))


def run_industry_year_report_by_exchange(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Replace ``output`` with the ordered industry-year report per exchange as headerless CSV."""
    report = industry.industry_year_report_by_exchange(read_prices(spark, folder), read_stocks(spark, folder))
    sinks.write_csv(report, output, header=False)
    written = sinks.read_committed_csv(spark, output, INDUSTRY_YEAR_REPORT_BY_EXCHANGE, header=False)
    return industry.order_report_by_exchange(written)


def run_ticker_year_report_rounded(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Replace ``output`` with the rounded ticker-year report as tab-separated lines."""
    report = _computed(ticker_year.ticker_year_stats_rounded(read_prices(spark, folder), read_stocks(spark, folder)))
    sinks.write_tsv(report, output)
    return report


def run_ticker_year_report_two_places(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the two-place ticker-year report as one formatted line per row to a new folder."""
    report = _computed(ticker_year.ticker_year_stats_two_places(read_prices(spark, folder), read_stocks(spark, folder)))
    sinks.write_text_lines(report, output, TICKER_YEAR_TEMPLATE, list(report.columns))
    return report


def run_industry_year_leaders(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the daily leaders as one formatted line per row to a new folder."""
    report = _computed(industry.industry_year_leaders(read_prices(spark, folder), read_stocks(spark, folder)))
    sinks.write_text_lines(report, output, INDUSTRY_LEADERS_TEMPLATE, list(report.columns))
    return report


def run_industry_report_all_years(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Replace ``output`` with the all-years industry report as tab-separated lines."""
    report = _computed(industry.industry_report_all_years(read_prices(spark, folder), read_stocks(spark, folder)))
    sinks.write_tsv(report, output)
    return report


def run_invalid_price_rows(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Replace ``quarantine`` with the bars failing validity checks (Parquet)."""
    sinks.write_parquet(cleaning.invalid_price_rows(read_prices(spark, folder)), quarantine)
    return sinks.read_committed_parquet(spark, quarantine)


def run_ticker_year_report_on_time(spark: SparkSession, folder: str, output: str, late_output: str) -> tuple[DataFrame, int]:
    """Replace ``output`` with the ticker-year report over on-time bars; return it and the late count.

    The late bars are counted while the report is written (an observation on
    the same scan), so the count costs no extra pass.  It replaces
    ``late_output``, one row of JSON, and is logged.
    """
    on_time, observation = cleaning.on_time_bars(read_prices(spark, folder))
    sinks.write_parquet(ticker_year.ticker_year_stats(on_time, read_stocks(spark, folder)), output)
    late = int(observation.get["late_bars"])
    LOG.warning("ticker-year report over on-time bars: %d late bars dropped", late)
    sinks.write_json(spark.createDataFrame([(late,)], "late_bars long"), late_output)
    return sinks.read_committed_parquet(spark, output), late


@contextmanager
def parsed_export(spark: SparkSession, folder: str, quarantine: str) -> Iterator[DataFrame]:
    """The valid quotes rows of the export, for as long as a job needs them.

    The lines are read and parsed once; malformed ones replace ``quarantine`` (Parquet).
    """
    with work_folder(spark, "parsed-lines") as path:
        quotes, rejected = export.store_parsed_lines(read_quote_lines(spark, folder), path)
        sinks.write_parquet(rejected, quarantine)
        yield quotes


def run_ticker_year_report_from_export(spark: SparkSession, folder: str, output: str, quarantine: str) -> DataFrame:
    """Whole ticker-year job over the raw export: parse, quarantine, report, write."""
    with parsed_export(spark, folder, quarantine) as quotes:
        sinks.write_csv(ticker_year.ticker_year_stats_from_quotes(quotes), output, header=False)
    return sinks.read_committed_csv(spark, output, TICKER_YEAR_REPORT, header=False)


def run_ticker_year_arrival_and_range_from_export(spark: SparkSession, folder: str, output: str, quarantine: str) -> DataFrame:
    """The ticker-year report of the raw export under two definitions of the yearly change.

    ``output/arrival`` takes the first and last close in the order of the lines,
    ``output/range`` the lowest and the highest; each is headerless CSV and replaced
    on its own.  Returns both, told apart by ``report``.
    """
    with parsed_export(spark, folder, quarantine) as quotes, work_folder(spark, "ticker-years") as path:
        for name, report in ticker_year.arrival_and_range_from_quotes(quotes, path).items():
            sinks.write_csv(report, f"{output}/{name}", header=False)
    written = {name: sinks.read_committed_csv(spark, f"{output}/{name}", TICKER_YEAR_REPORT, header=False) for name in ("arrival", "range")}
    arrival, by_range = (frame.select(F.lit(name).alias("report"), "*") for name, frame in written.items())
    return arrival.unionByName(by_range)


def run_industry_year_report_from_export(spark: SparkSession, folder: str, output: str, quarantine: str) -> DataFrame:
    """Whole industry-year job over the raw export: parse, quarantine, report, write ordered."""
    with parsed_export(spark, folder, quarantine) as quotes:
        sinks.write_csv(industry.industry_year_report_from_quotes(quotes), output, header=False)
    return industry.order_report(sinks.read_committed_csv(spark, output, INDUSTRY_YEAR_REPORT, header=False))


def run_reconcile_export(spark: SparkSession, folder: str, output: str, differences: str, quarantine: str) -> DataFrame:
    """Compare the export with the price feed and replace ``output`` with the yearly counts per ticker (Parquet).

    The days that one side lacks, or whose values differ, replace ``differences``
    with both sides' values; malformed lines replace ``quarantine``.
    """
    prices, stocks = read_prices(spark, folder), read_stocks(spark, folder)
    with parsed_export(spark, folder, quarantine) as quotes, work_folder(spark, "compared-days") as path:
        days = stored(reconcile.compare_days(quotes, prices, stocks), path)
        sinks.write_parquet(days.where(F.col("difference").isNotNull()), differences)
        sinks.write_parquet(reconcile.yearly_differences(days), output)
    return sinks.read_committed_parquet(spark, output)


def run_ticker_year_report_from_csv(spark: SparkSession, path: str, output: str) -> DataFrame:
    """The ticker-year report over quotes CSV files with a header; replaces ``output``."""
    report = ticker_year.ticker_year_stats_from_quotes(files.read_csv(spark, path, QUOTES))
    sinks.write_csv(report, output, header=False)
    return sinks.read_committed_csv(spark, output, TICKER_YEAR_REPORT, header=False)


def run_industry_year_report_from_csv(spark: SparkSession, path: str, output: str) -> DataFrame:
    """The ordered industry-year report over quotes CSV files with a header; replaces ``output``."""
    report = industry.industry_year_report_from_quotes(files.read_csv(spark, path, QUOTES))
    sinks.write_csv(report, output, header=False)
    return industry.order_report(sinks.read_committed_csv(spark, output, INDUSTRY_YEAR_REPORT, header=False))


def run_export_quotes_csv(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Replace ``output`` with the quotes table as CSV with a header; return it read back."""
    prices, stocks = read_prices(spark, folder), read_stocks(spark, folder)
    prepare.assert_single_listing(prices, stocks)
    sinks.write_csv(prepare.prepare_quotes(prices, stocks), output, header=True)
    return sinks.read_committed_csv(spark, output, QUOTES, header=True)


def run_sql_over_quotes(spark: SparkSession, folder: str, statement: str, output: str) -> DataFrame:
    """Run a SQL statement over the view ``quotes`` and replace ``output`` with its result (Parquet)."""
    prices, stocks = read_prices(spark, folder), read_stocks(spark, folder)
    sinks.write_parquet(files.sql_over_view(prepare.prepare_quotes(prices, stocks), "quotes", statement), output)
    return sinks.read_committed_parquet(spark, output)


def run_load_quote_table(
    spark: SparkSession, folder: str, table: str, location: str, quarantine: str
) -> DataFrame:
    """Declare ``table`` over ``location`` if absent, then replace its contents with a fresh load.

    Every file's first line must name the table's columns in order; header
    lines anywhere are skipped and malformed lines go to ``quarantine``.
    """
    files.create_external_table(spark, table, QUOTES, location)
    declared = spark.table(table).columns
    bad = export.header_mismatches(read_quote_lines(spark, folder), declared).limit(1).collect()
    if bad:
        raise ValueError(f"file {bad[0].file} has header {bad[0].header!r}, expected {','.join(declared)!r}")
    with parsed_export(spark, folder, quarantine) as quotes:
        files.load_overwrite(quotes, table)
    return spark.table(table)


def run_augment_quotes(
    spark: SparkSession, folder: str, n: int | None, seed: int, combined: str, synthetic: str, factor: int = 1
) -> DataFrame:
    """Write the synthetic rows and the combined table, each as gzip CSV files with a header.

    ``n`` synthetic rows, or ``factor`` times the quotes row count when ``n`` is None.
    """
    prices, stocks = read_prices(spark, folder), read_stocks(spark, folder)
    prepare.assert_single_listing(prices, stocks)
    return write_augmented(prepare.prepare_quotes(prices, stocks), n, seed, combined, synthetic, factor)


def run_augment_export(
    spark: SparkSession, folder: str, n: int | None, seed: int, combined: str, synthetic: str, quarantine: str, factor: int = 1
) -> DataFrame:
    """As ``run_augment_quotes``, over the valid lines of the raw export; malformed ones replace ``quarantine``."""
    with parsed_export(spark, folder, quarantine) as quotes:
        return _write_augmented(quotes.select(*QUOTE_COLUMNS), n, seed, combined, synthetic, factor)


def write_augmented(quotes: DataFrame, n: int | None, seed: int, combined: str, synthetic: str, factor: int = 1) -> DataFrame:
    """Write ``quotes`` with synthetic rows fitted to them, as ``run_augment_quotes`` does.

    The quotes are computed once and stored while the job runs.
    """
    with work_folder(quotes.sparkSession, "quotes") as path:
        return _write_augmented(stored(quotes, path), n, seed, combined, synthetic, factor)


def _write_augmented(quotes: DataFrame, n: int | None, seed: int, combined: str, synthetic: str, factor: int) -> DataFrame:
    spark = quotes.sparkSession
    fit = augment.fit_source(quotes)
    n = n if n is not None else max(1, factor * fit.total)
    sinks.write_csv(augment.synthesize_quotes(quotes, n, seed, fit), synthetic, header=True, compressed=True)
    generated = sinks.read_committed_csv(spark, synthetic, QUOTES, header=True)
    sinks.write_csv(quotes.unionByName(generated), combined, header=True, compressed=True)
    return sinks.read_committed_csv(spark, combined, QUOTES, header=True)
