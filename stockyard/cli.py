"""Command-line entry: run a named job from an input folder to an output path.

    python -m stockyard <job> --input <folder of raw tables> --output <path> [--n N] [--seed S]

Jobs:
  prepare                      write the quotes table (Parquet), failing on a repeated listing
  augment                      write quotes plus n synthetic rows (under <output>/combined) and the synthetic
                               rows alone (<output>/synthetic), as gzip CSV files with a header
  ticker_year_report           headerless CSV, one row per ticker and year
  ticker_year_report_rounded   tab-separated lines, ticker first
  ticker_year_report_two_places  formatted text lines in a new folder
  industry_year_report         headerless CSV ordered by industry change
  industry_year_leaders        formatted text lines in a new folder
  industry_report_all_years    tab-separated lines
  ticker_year_report_from_export    the ticker-year job over the raw CSV export lines
  industry_year_report_from_export  the industry-year job over the raw CSV export lines
  ticker_year_report_arrival   the ticker-year report with the change taken by arrival order
  ticker_year_report_range     the ticker-year report with the change from lowest to highest close
  ticker_year_report_from_csv    the ticker-year report; --input names quotes CSV files with a header
  industry_year_report_from_csv  the industry-year report; --input as above
  augment_csv                  as augment; --input as above
  invalid_price_rows           quarantine table (Parquet) of bars failing validity checks
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import ticker_year
from stockyard.plans import jobs
from stockyard.schema import QUOTES
from stockyard.session import build_session, size_shuffles
from stockyard.sources import files

DEFAULT_SEED = 20180824


def _augment(spark, folder, output, n, seed):
    if n is None:
        raise SystemExit("augment needs --n")
    return jobs.run_augment_quotes(spark, folder, n, seed, f"{output}/combined", f"{output}/synthetic")


def _sql(spark, folder, output, statement):
    if statement is None:
        raise SystemExit("sql needs --statement")
    return jobs.run_sql_over_quotes(spark, folder, statement, output)


def _augment_export(spark, folder, output, n, seed):
    if n is None:
        raise SystemExit("augment_export needs --n")
    return jobs.run_augment_export(spark, folder, n, seed, f"{output}/combined", f"{output}/synthetic", f"{output}/quarantine")


def _augment_csv(spark, path, output, n, seed):
    if n is None:
        raise SystemExit("augment_csv needs --n")
    return jobs.write_augmented(files.read_csv(spark, path, QUOTES), n, seed, f"{output}/combined", f"{output}/synthetic")


JOBS = {
    "prepare": lambda spark, i, o, n, s: jobs.run_prepare_quotes(spark, i, o),
    "augment": _augment,
    "ticker_year_report": lambda spark, i, o, n, s: jobs.run_ticker_year_report(spark, i, o),
    "ticker_year_report_rounded": lambda spark, i, o, n, s: jobs.run_ticker_year_report_rounded(spark, i, o),
    "ticker_year_report_two_places": lambda spark, i, o, n, s: jobs.run_ticker_year_report_two_places(spark, i, o),
    "industry_year_report": lambda spark, i, o, n, s: jobs.run_industry_year_report(spark, i, o),
    "industry_year_report_by_exchange": lambda spark, i, o, n, s: jobs.run_industry_year_report_by_exchange(spark, i, o),
    "industry_year_leaders": lambda spark, i, o, n, s: jobs.run_industry_year_leaders(spark, i, o),
    "industry_report_all_years": lambda spark, i, o, n, s: jobs.run_industry_report_all_years(spark, i, o),
    "ticker_year_report_from_export": lambda spark, i, o, n, s: jobs.run_ticker_year_report_from_export(
        spark, i, f"{o}/report", f"{o}/quarantine"
    ),
    "industry_year_report_from_export": lambda spark, i, o, n, s: jobs.run_industry_year_report_from_export(
        spark, i, f"{o}/report", f"{o}/quarantine"
    ),
    "ticker_year_report_arrival": lambda spark, i, o, n, s: jobs.run_ticker_year_report(
        spark, i, o, ticker_year.ticker_year_stats_arrival
    ),
    "ticker_year_report_range": lambda spark, i, o, n, s: jobs.run_ticker_year_report(
        spark, i, o, ticker_year.ticker_year_stats_range
    ),
    "ticker_year_report_from_csv": lambda spark, i, o, n, s: jobs.run_ticker_year_report_from_csv(spark, i, o),
    "industry_year_report_from_csv": lambda spark, i, o, n, s: jobs.run_industry_year_report_from_csv(spark, i, o),
    "ticker_year_arrival_and_range_from_export": lambda spark, i, o, n, s: (
        jobs.run_ticker_year_arrival_and_range_from_export(spark, i, o, f"{o}/quarantine")
    ),
    "reconcile_export": lambda spark, i, o, n, s: jobs.run_reconcile_export(
        spark, i, f"{o}/report", f"{o}/differences", f"{o}/quarantine"
    ),
    "augment_csv": _augment_csv,
    "augment_export": _augment_export,
    "invalid_price_rows": lambda spark, i, o, n, s: jobs.run_invalid_price_rows(spark, i, o),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stockyard", description="Run a stockyard job.")
    p.add_argument("job", choices=sorted([*JOBS, "sql"]))
    p.add_argument("--input", required=True, help="folder holding the raw tables, or quotes CSV files")
    p.add_argument("--output", required=True, help="output folder (replaced, or created new)")
    p.add_argument("--n", type=int, default=None, help="synthetic rows to add (augment)")
    p.add_argument("--seed", type=int, default=DEFAULT_SEED, help="seed of the synthetic rows (augment)")
    p.add_argument("--statement", default=None, help="SQL over the view quotes (sql)")
    return p


def submit(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Run the job named in ``argv`` on ``spark``; returns what the job delivered."""
    args = parser().parse_args(argv)
    if args.job == "sql":
        return _sql(spark, args.input, args.output, args.statement)
    return JOBS[args.job](spark, args.input, args.output, args.n, args.seed)


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    spark = build_session(app_name="stockyard")
    size_shuffles(spark, parser().parse_args(argv).input)
    result = submit(spark, argv)
    print(f"{parser().parse_args(argv).job}: {result.count()} rows")
    return 0
