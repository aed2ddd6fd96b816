"""Physical plans: one scan of the bars per report, pruned reads, no Python in the hot path."""

from __future__ import annotations

import pytest

from stockyard.operators import approx, cleaning, industry, prepare, ticker_year
from stockyard.sources.tables import read_prices, read_stocks

REPORTS = [
    ticker_year.ticker_year_stats,
    ticker_year.ticker_year_stats_rounded,
    ticker_year.compare_ticker_year_variants,
    industry.industry_year_report,
    industry.industry_year_leaders,
    industry.industry_report_all_years,
    industry.ticker_year_activity,
    approx.median_daily_gain_per_industry_year,
    approx.volume_quartiles_per_ticker_year,
    prepare.prepare_quotes,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def frames(spark, sf001):
    spark.catalog.clearCache()
    return read_prices(spark, sf001), read_stocks(spark, sf001)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_one_scan_of_bars_and_no_python(frames, report):
    plan = plan_text(report(*frames))
    assert plan.count("stock_prices.parquet") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_bars_read_only_needed_columns(frames):
    plan = plan_text(industry.industry_year_report(*frames))
    scan = [line for line in plan.splitlines() if "stock_prices.parquet" in line][0]
    assert "adj_close" not in scan and "loaded_at" not in scan and "seq" not in scan


def test_reports_aggregate_before_the_join(frames):
    # The company join sees one row per ticker-year, not every bar.
    plan = plan_text(ticker_year.ticker_year_stats(*frames))
    join_at = plan.index("Join")
    assert "partial_" in plan[join_at:]


def test_caller_filter_reaches_the_scan(frames):
    prices, stocks = frames
    recent = prices.where("date >= DATE'2015-01-01'")
    plan = plan_text(cleaning.latest_price_per_day(recent))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan


def test_bucketed_companies_are_not_shuffled(spark, frames):
    from stockyard.streaming.prices import frozen_dimension

    prices, stocks = frames
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = frozen_dimension(stocks)
        joined = prepare.join_dimension(prices.select("ticker", "date", "close"), dim, "date")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        # Only the bars are shuffled to meet the bucketed table.
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
