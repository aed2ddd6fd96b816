"""Properties: partitioning invariance, variant agreement, and generated edge cases."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockyard.operators import cleaning, industry, ranking, ticker_year
from stockyard.schema import PRICES, STOCKS
from stockyard.sources.tables import read_prices, read_stocks
from tests.conftest import assert_rows_equal


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "report",
    [ticker_year.ticker_year_stats, industry.industry_year_report, industry.industry_report_all_years,
     industry.ticker_year_activity],
    ids=lambda f: f.__name__,
)
def test_reports_ignore_partitioning(spark, sf001, report):
    prices, stocks = read_prices(spark, sf001), read_stocks(spark, sf001)
    ordered = report in (industry.industry_year_report, industry.industry_report_all_years)
    assert_rows_equal(rows(report(prices.repartition(17), stocks)), rows(report(prices, stocks)), ordered=ordered)


def test_arrival_equals_date_order_when_seq_follows_dates(spark, sf001):
    prices, stocks = read_prices(spark, sf001), read_stocks(spark, sf001)
    unique_days = cleaning.latest_price_per_day(prices)
    by_date = Window.orderBy("ticker", "date")
    reseq = unique_days.withColumn("seq", F.row_number().over(by_date).cast("long"))
    assert_rows_equal(
        rows(ticker_year.ticker_year_stats_arrival(reseq, stocks)), rows(ticker_year.ticker_year_stats(reseq, stocks))
    )


# Generated bars: a few tickers and days so that ties, repeats, NULLs and zeros are common.
price = st.one_of(st.none(), st.just(0.0), st.sampled_from([0.5, 1.0, 1.25, 2.0, 10.0, 99.5, -3.0]))
bar = st.tuples(
    st.sampled_from(["AA", "BB", "CC", "NA", "DD"]),
    price, price, price, price, price,
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 500.0, 700.0])),
    st.sampled_from([dt.date(2016, 12, 30), dt.date(2017, 1, 2), dt.date(2017, 1, 3), dt.date(2017, 6, 1)]),
)
listings = [
    ("AA", "NYSE", "Alpha", "Tech", "Soft"),
    ("BB", "NASDAQ", "Beta, Inc.", "Tech", "Soft"),
    ("CC", "NYSE", None, "", "N/A"),
    ("NA", "NYSE", "En A", None, None),
]


def duckdb_rows(bars_rows, sql):
    con = duckdb.connect()
    cols = PRICES.fieldNames()
    prices_pd = pd.DataFrame(bars_rows, columns=cols)
    for c in ("open", "close", "adj_close", "low", "high", "volume"):
        prices_pd[c] = prices_pd[c].astype("float64")
    prices_pd["seq"] = prices_pd["seq"].astype("int64")
    stocks_pd = pd.DataFrame(listings, columns=STOCKS.fieldNames())
    con.register("stock_prices", prices_pd)
    con.register("stocks", stocks_pd)
    return con.execute(sql).fetchall()


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bar, min_size=1, max_size=25))
def test_generated_bars_match_sql(spark, generated):
    data = [
        (t, o, c, a, lo, hi, v, d, i, dt.datetime.combine(d, dt.time(21)) + dt.timedelta(days=1))
        for i, (t, o, c, a, lo, hi, v, d) in enumerate(generated)
    ]
    prices = spark.createDataFrame(data, PRICES)
    stocks = spark.createDataFrame(listings, STOCKS)
    checks = [
        (ticker_year.ticker_year_stats(prices, stocks), ticker_year.TICKER_YEAR_STATS_SQL, False),
        (industry.industry_year_report(prices, stocks), industry.INDUSTRY_YEAR_REPORT_SQL, True),
        (industry.industry_report_all_years(prices, stocks), industry.INDUSTRY_REPORT_ALL_YEARS_SQL, True),
        (industry.ticker_year_activity(prices, stocks), industry.TICKER_YEAR_ACTIVITY_SQL, False),
        (ranking.rank_daily_gains(prices, stocks, 3), None, False),
    ]
    for df, sql, ordered in checks:
        if sql is None:
            # Rows tied on (gain, ticker, date) may swap positions; compare the multiset.
            expected = duckdb_rows(data, ranking.RANK_DAILY_GAINS_SQL)
            assert sorted(map(str, rows(df))) == sorted(map(str, expected))
            continue
        assert_rows_equal(rows(df), duckdb_rows(data, sql), ordered=ordered)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2030, 1, 1)), st.integers(-3, 800)), min_size=1, max_size=40))
def test_weekdays_between_matches_day_by_day_count(spark, pairs):
    from stockyard.operators.cleaning import weekdays_between

    data = [(first, first + dt.timedelta(days=span)) for first, span in pairs]
    df = spark.createDataFrame(data, "first date, last date")
    got = [r.w for r in df.select(weekdays_between(F.col("first"), F.col("last")).alias("w")).collect()]
    expected = [
        sum(1 for k in range((last - first).days + 1) if (first + dt.timedelta(days=k)).weekday() < 5)
        for first, last in data
    ]
    assert got == expected
