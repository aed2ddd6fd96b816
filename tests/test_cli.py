"""The command-line entry runs each named job from an input folder to an output path."""

from __future__ import annotations

import pytest

from stockyard.cli import JOBS, parser, submit
from stockyard.operators.prepare import QUOTES_SQL
from stockyard.operators.ticker_year import TICKER_YEAR_STATS_ARRIVAL_SQL, TICKER_YEAR_STATS_RANGE_SQL
from stockyard.plans import jobs
from stockyard.session import work_path
from stockyard.sources import sinks
from tests.conftest import assert_rows_equal, check_against_sql, duck


@pytest.mark.parametrize(
    "job,extra",
    [
        ("prepare", []),
        ("ticker_year_report", []),
        ("industry_year_report", []),
        ("ticker_year_report_rounded", []),
        ("industry_year_leaders", []),
        ("ticker_year_report_from_export", []),
        ("ticker_year_arrival_and_range_from_export", []),
        ("industry_year_report_by_exchange", []),
        ("augment_export", ["--n", "500"]),
        ("invalid_price_rows", []),
        ("augment", ["--n", "500", "--seed", "3"]),
    ],
)
def test_jobs_write_their_output(spark, sf0001, job, extra):
    output = work_path(spark, f"cli-{job}")
    result = submit(spark, [job, "--input", sf0001, "--output", output, *extra])
    assert result.count() > 0
    assert sinks.path_exists(spark, output)


def test_a_statement_runs_over_the_quotes(spark, sf0001):
    output = work_path(spark, "cli-sql")
    statement = "SELECT exchange, count(*) AS bars FROM quotes GROUP BY exchange"
    rows = submit(spark, ["sql", "--input", sf0001, "--output", output, "--statement", statement]).collect()
    expected = duck(sf0001).execute(f"SELECT exchange, count(*) FROM ({QUOTES_SQL}) q GROUP BY exchange").fetchall()
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert sinks.read_committed_parquet(spark, output).count() == len(expected)


def test_augment_adds_exactly_n(spark, sf0001):
    base = submit(spark, ["prepare", "--input", sf0001, "--output", work_path(spark, "cli-base")]).count()
    combined = submit(spark, ["augment", "--input", sf0001, "--output", work_path(spark, "cli-aug"), "--n", "321"])
    assert combined.count() == base + 321


def test_reports_from_csv_equal_those_from_tables(spark, sf0001):
    quotes = work_path(spark, "cli-quotes")
    count = jobs.run_export_quotes_csv(spark, sf0001, quotes).count()
    for job in ("ticker_year_report", "industry_year_report"):
        tables = submit(spark, [job, "--input", sf0001, "--output", work_path(spark, "cli-tables")])
        csv = submit(spark, [f"{job}_from_csv", "--input", quotes, "--output", work_path(spark, "cli-csv")])
        assert_rows_equal(csv.collect(), tables.collect())
    more = submit(spark, ["augment_csv", "--input", quotes, "--output", work_path(spark, "cli-more"), "--n", "50"])
    assert more.count() == count + 50


@pytest.mark.parametrize("definition,sql", [("arrival", TICKER_YEAR_STATS_ARRIVAL_SQL), ("range", TICKER_YEAR_STATS_RANGE_SQL)])
def test_report_definitions(spark, sf0001, definition, sql):
    report = submit(spark, [f"ticker_year_report_{definition}", "--input", sf0001, "--output", work_path(spark, "cli-defined")])
    check_against_sql(report, sf0001, sql)


def test_every_job_is_listed():
    assert set(parser().parse_args(["prepare", "--input", "a", "--output", "b"]).__dict__) >= {"job", "input", "output"}
    assert {"prepare", "augment", "ticker_year_report", "industry_year_report"} <= set(JOBS)
