"""Past reports stay as they were, and the last one is today's."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockyard.operators import as_published, cleaning, ticker_year
from stockyard.sources.tables import read_prices, read_stocks


def test_a_date_after_all_arrivals_gives_the_latest_report(spark, sf001):
    prices, stocks = read_prices(spark, sf001), read_stocks(spark, sf001)
    past = as_published.ticker_year_report_as_published(prices, stocks, [dt.date(2050, 1, 1)]).drop("report_date")
    latest = ticker_year.ticker_year_stats(cleaning.latest_price_per_day(prices), stocks)
    rounded = [frame.withColumns({c: F.round(c, 6) for c in ("average_volume", "percentage_change")}) for frame in (past, latest)]
    assert rounded[0].exceptAll(rounded[1]).count() == rounded[1].exceptAll(rounded[0]).count() == 0


def test_later_bars_change_no_older_report(spark, sf001):
    prices, stocks = read_prices(spark, sf001), read_stocks(spark, sf001)
    dates = [dt.date(2005, 2, 1), dt.date(2010, 2, 1)]
    whole = as_published.ticker_year_report_as_published(prices, stocks, [*dates, dt.date(2015, 2, 1)]).where(F.col("report_date") <= dates[1])
    early = as_published.ticker_year_report_as_published(prices.where("loaded_at < '2010-02-01'"), stocks, dates)
    columns = ["report_date", "ticker", "year", "low", "high"]
    assert sorted(whole.select(columns).collect()) == sorted(early.select(columns).collect())


def test_a_version_holds_until_the_next_is_known(spark):
    # Made-up bars: one day restated twice, the second time within the same report year.
    day, rows = dt.date(2000, 6, 1), []
    for seq, (loaded, close) in enumerate([(dt.datetime(2000, 6, 1, 20), 1.0), (dt.datetime(2002, 3, 1), 2.0), (dt.datetime(2002, 4, 1), 3.0)]):
        rows.append(("A", day, 1.0, 5.0, close, 10.0, seq, loaded))
    prices = spark.createDataFrame(rows, "ticker string, date date, low double, high double, close double, volume double, seq long, loaded_at timestamp")
    dates = [dt.date(y, 2, 1) for y in range(2000, 2005)]
    found = as_published.bar_versions(prices, dates).orderBy("since").collect()
    assert [(r.since, r.until, r.close) for r in found] == [(1, 3, 1.0), (3, 5, 3.0)]
