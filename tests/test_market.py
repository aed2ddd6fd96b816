"""Market measures over series in many ranges, and the export compared with the feed day by day."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from stockyard.operators import market, ranking, reconcile
from stockyard.schema import PRICES, STOCKS
from stockyard.sources.tables import read_prices, read_stocks
from tests.conftest import check_against_sql


def test_short_ranges_change_no_result(spark, sf0001):
    prices, stocks = read_prices(spark, sf0001), read_stocks(spark, sf0001)
    check_against_sql(market.daily_market_breadth(prices, stocks, 400), sf0001, market.DAILY_MARKET_BREADTH_SQL)
    check_against_sql(market.industry_price_index(prices, stocks, 30), sf0001, market.INDUSTRY_PRICE_INDEX_SQL)


def test_sorted_rows_are_not_shuffled_again_for_their_positions(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("key"), "id").unionAll(spark.sql("SELECT CAST(NULL AS BIGINT), 1L"))
    placed = ranking.positions_within(rows, ["key"], [F.desc("id")], 5)
    assert "Exchange hashpartitioning" not in placed._jdf.queryExecution().toString()
    assert {tuple(row) for row in placed.collect()} == {(i % 7, i, (999 - i) // 7 + 1) for i in range(1000)}


def test_a_year_of_bars_makes_a_new_high_also_across_ranges(spark):
    def bars(ticker, count, first=0):
        return [(ticker, 1.0, 1.0, float(k), 1.0, 1.0, 5.0, date.fromordinal(735000 + k), k, datetime(2020, 2, 1)) for k in range(first, count)]

    # Made-up prices that rise daily: over three ranges, and after a bar without a date, from which no age follows.
    undated = ("N", 1.0, 1.0, 0.0, 1.0, 1.0, 5.0, None, 0, datetime(2020, 2, 1))
    prices = spark.createDataFrame([*bars("A", 900), *bars("N", 380, 1), undated], PRICES)
    stocks = spark.createDataFrame([("A", "NYSE", "a", "s", "i"), ("N", "NASDAQ", "n", "s", "i")], STOCKS)
    for rows, per_range, expected in (("ticker = 'A'", 1, ("NYSE", 900, 899, 900 - 364, 0)), ("ticker = 'N'", 1000, ("NASDAQ", 380, 379, 0, 0))):
        breadth = market.daily_market_breadth(prices.where(rows), stocks, per_range)
        # One for the positions, one for the companies.
        assert breadth._jdf.queryExecution().optimizedPlan().toString().count("Join") == 2
        found = breadth.groupBy("exchange").agg(F.sum("traded"), F.sum("advances"), F.sum("new_highs"), F.sum("new_lows")).collect()
        assert [tuple(row) for row in found] == [expected]


def test_later_prices_never_choose_a_months_winners(spark, sf0001):
    prices = read_prices(spark, sf0001)
    whole = {row["month"]: row for row in market.momentum_backtest(prices).collect()}
    cut = sorted(whole)[len(whole) // 2]
    earlier = market.momentum_backtest(prices.where(F.col("date") < F.lit(cut))).collect()
    assert earlier and {row["month"] for row in earlier} == {month for month in whole if month < cut}
    assert all(row["winner_return"] == whole[row["month"]]["winner_return"] for row in earlier)


def test_days_are_compared_by_their_last_version(spark):
    def bar(ticker, day, close, seq):
        return (ticker, 1.0, close, 1.0, 1.0, 1.0, 5.0, date(2020, 1, day), seq, datetime(2020, 2, 1))

    # Made-up rows: a restated bar, one without a line, one without a close, one of an unlisted ticker.
    prices = spark.createDataFrame(
        [bar("A", 1, 9.0, 1), bar("A", 1, 2.0, 2), bar("A", 2, 3.0, 3), bar("A", 3, None, 4), bar("A", 4, 4.0, 5), bar("X", 1, 1.0, 6)], PRICES
    )
    stocks = spark.createDataFrame([("A", "NYSE", "a", "s", "i"), ("A", "NYSE", "b", "s", "i")], STOCKS)

    def line(ticker, day, close, number):
        return ("f", number, ticker, date(2020, 1, day), 1.0, close, 1.0, 1.0, 1.0, 5.0)

    lines = spark.createDataFrame(
        [line("A", 1, 7.0, 1), line("A", 1, 2.0, 2), line("A", 3, None, 3), line("A", 4, 5.0, 4), line("X", 1, 1.0, 5), line(None, 1, 1.0, 6)],
        "file string, line_no int, ticker string, date date, open double, close double, adj_close double, low double, high double, volume double",
    )
    days = reconcile.compare_days(lines, prices, stocks)
    found = {(row["ticker"], row["date"].day): row["difference"] for row in days.collect()}
    assert found == {("A", 1): None, ("A", 2): "not_exported", ("A", 3): None, ("A", 4): "values", ("X", 1): "not_fed", (None, 1): "not_fed"}
    years = {row["ticker"]: tuple(row)[2:] for row in reconcile.yearly_differences(days).collect()}
    assert years == {"A": (3, 4, 3, 2, 25.0), "X": (1, 0, 0, 0, None), None: (1, 0, 0, 0, None)}
