"""A long series cut into many ranges gives the same measures as one window over it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockyard.operators import ranking, series
from stockyard.sources.tables import read_prices, read_stocks
from tests.conftest import check_against_sql


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return read_prices(spark, sf001), read_stocks(spark, sf001)


def test_ranges_overlap_by_what_their_measures_look_back(spark, frames):
    days = frames[0].select("ticker", "date").distinct()
    rows = series.in_ranges(days, 3, 50)
    assert rows.where(~F.col("lent")).count() == days.count()
    sizes = rows.groupBy("ticker", "range").agg(F.count("*").alias("bars"), F.count(F.when(F.col("lent"), 1)).alias("lent"), F.max("position").alias("upto"))
    hot = sizes.orderBy(F.desc("upto")).first()
    # The ticker with the most days is spread over many ranges of bounded size.
    assert hot["range"] > 10
    assert sizes.agg(F.max("bars")).first()[0] == 53
    assert sizes.where("range > 0 AND bars > lent AND lent <> 3").count() == sizes.where("range = 0 AND lent > 0").count() == 0


def test_short_ranges_change_no_result(frames, sf001):
    prices, stocks = frames
    check_against_sql(series.moving_average_crossings(prices, 200), sf001, series.MOVING_AVERAGE_CROSSINGS_SQL)
    check_against_sql(series.ticker_risk_report(prices, stocks, 40), sf001, series.TICKER_RISK_REPORT_SQL)


def test_directions_alternate(frames):
    found = series.moving_average_crossings(frames[0]).orderBy("ticker", "date").collect()
    assert found
    assert all(a["direction"] != b["direction"] for a, b in zip(found, found[1:]) if a["ticker"] == b["ticker"])


def test_top_rows_are_limited_before_the_shuffle(frames):
    rows = frames[0].select("ticker", "date", "volume")
    top = ranking.top_per_group(rows, ["ticker"], [F.desc_nulls_last("volume"), F.asc("date")], 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    # Written from the last step to the first.
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial")
    assert top.groupBy("ticker").count().agg(F.max("count")).first()[0] == 3
