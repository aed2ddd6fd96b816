"""Hand-worked answers on the golden rows, which tell the report variants apart."""

from __future__ import annotations

import pytest

from stockyard.operators import industry, prepare, ticker_year
from tests.fixtures import golden


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    return golden(spark)


def test_prepare_drops_unlisted_and_fills_missing(tables):
    prices, stocks = tables
    quotes = prepare.prepare_quotes(prices, stocks).collect()
    assert len(quotes) == 9
    assert {r.ticker for r in quotes} == {"AAA", "BBB", "CCC"}
    ccc = [r for r in quotes if r.ticker == "CCC"][0]
    assert (ccc.sector, ccc.industry) == ("N/A", "N/A")
    assert {r.name for r in quotes if r.ticker == "BBB"} == {"BETA, INC."}


def test_prepare_can_clean_names(tables):
    prices, stocks = tables
    names = {r.name for r in prepare.prepare_quotes(prices, stocks, clean_names=True).collect()}
    assert "BETA  INC." in names


def test_ticker_year_variants(tables):
    prices, stocks = tables
    by_date = by_key(ticker_year.ticker_year_stats(prices, stocks), "ticker", "year")
    arrival = by_key(ticker_year.ticker_year_stats_arrival(prices, stocks), "ticker", "year")
    ranged = by_key(ticker_year.ticker_year_stats_range(prices, stocks), "ticker", "year")
    assert set(by_date) == {("AAA", 2017), ("AAA", 2018), ("BBB", 2017), ("BBB", 2018), ("CCC", 2018)}
    aaa = by_date[("AAA", 2017)]
    assert (aaa.low, aaa.high, aaa.average_volume) == (7.0, 17.0, 200.5)
    assert aaa.percentage_change == pytest.approx(20.0)
    assert arrival[("AAA", 2017)].percentage_change == pytest.approx(-6.666666, rel=1e-5)
    assert ranged[("AAA", 2017)].percentage_change == pytest.approx(50.0)
    assert by_date[("BBB", 2017)].percentage_change == pytest.approx(-9.090909, rel=1e-5)
    assert ranged[("BBB", 2017)].percentage_change == pytest.approx(10.0)
    assert by_date[("CCC", 2018)].percentage_change == 0.0
    assert by_date[("BBB", 2017)].name == "BETA, INC."


def test_rounded_variant(tables):
    prices, stocks = tables
    rows = ticker_year.ticker_year_stats_rounded(prices, stocks)
    assert rows.columns[:3] == ["ticker", "name", "year"]
    aaa = by_key(rows, "ticker", "year")[("AAA", 2017)]
    assert aaa.average_volume == 200 and aaa.percentage_change == 20.0
    assert by_key(rows, "ticker", "year")[("BBB", 2017)].percentage_change == -9.09


def test_industry_year_report_order_and_leaders(tables):
    prices, stocks = tables
    rows = industry.industry_year_report(prices, stocks).collect()
    assert [(r.sector, r.year) for r in rows] == [("TECH", 2018), ("N/A", 2018), ("TECH", 2017)]
    tech17 = rows[2]
    assert tech17.percentage == pytest.approx(-2.1052631, rel=1e-6)
    assert (tech17.max_percentage, tech17.max_ticker_percentage) == (25.0, "AAA")
    assert (tech17.max_volume, tech17.max_ticker_volume) == (500.0, "BBB")
    na = rows[1]
    assert (na.max_ticker_percentage, na.max_volume, na.max_ticker_volume) == ("CCC", 0.0, "CCC")


def test_industry_year_leaders_order(tables):
    prices, stocks = tables
    rows = industry.industry_year_leaders(prices, stocks).collect()
    assert [(r.sector, r.year) for r in rows] == [("TECH", 2017), ("TECH", 2018), ("N/A", 2018)]
    assert "percentage" not in industry.industry_year_leaders(prices, stocks).columns


def test_industry_report_all_years(tables):
    prices, stocks = tables
    rows = industry.industry_report_all_years(prices, stocks).collect()
    assert [(r.sector, r.year) for r in rows] == [("N/A", 2018), ("TECH", 2018), ("TECH", 2017)]
    tech = rows[1]
    assert (tech.percentage, tech.max_ticker_percentage, tech.max_percentage) == (30.0, "BBB", 50.0)
    assert (tech.max_ticker_volume, tech.max_volume) == ("AAA", 802.0)
    assert rows[2].percentage == -2.11


def test_empty_input_keeps_schema(spark, tables):
    prices, stocks = tables
    empty = prices.where("false")
    report = industry.industry_year_report(empty, stocks)
    assert report.count() == 0
    assert report.columns == [
        "sector", "industry", "year", "percentage", "max_percentage",
        "max_ticker_percentage", "max_volume", "max_ticker_volume",
    ]
