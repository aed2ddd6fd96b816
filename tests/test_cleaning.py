"""Cleaning rules: lateness count, deduplication and latest-version laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockyard.operators import cleaning
from stockyard.plans import jobs
from stockyard.session import work_path
from stockyard.sources.tables import read_prices
from tests.conftest import duck


def test_late_count_is_observed(spark, sf001):
    beside = work_path(spark, "late-bars")
    _, late = jobs.run_ticker_year_report_on_time(spark, sf001, work_path(spark, "on-time"), beside)
    expected = duck(sf001).execute(
        "SELECT count(*) FROM stock_prices WHERE NOT (loaded_at < CAST(date + INTERVAL 3 DAY AS TIMESTAMP))"
    ).fetchone()[0]
    assert late == expected > 0
    assert [row["late_bars"] for row in spark.read.json(beside).collect()] == [late]


def test_dedupe_keeps_restatements(spark, odd):
    prices = read_prices(spark, odd)
    deduped = cleaning.dedupe_price_rows(prices)
    assert deduped.count() == prices.select("seq").distinct().count()
    assert deduped.count() == prices.distinct().count()


def test_latest_one_row_per_day_and_newest(spark, odd):
    prices = read_prices(spark, odd)
    latest = cleaning.latest_price_per_day(prices)
    assert latest.count() == prices.select("ticker", "date").distinct().count()
    newest = prices.groupBy("ticker", "date").agg(F.max("loaded_at").alias("m"))
    joined = latest.join(newest, ["ticker", "date"])
    assert joined.where(F.col("loaded_at") != F.col("m")).count() == 0


def test_latest_values_come_without_the_other_columns(spark, odd):
    # A newer bar without a price, added for the test, still wins.
    prices = read_prices(spark, odd)
    unpriced = prices.limit(5).withColumns({"adj_close": F.lit(None).cast("double"), "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 9 YEARS")})
    prices = prices.unionByName(unpriced)
    latest = cleaning.latest_price_per_day(prices, ["adj_close"])
    assert not any(name in latest._jdf.queryExecution().executedPlan().toString() for name in ("open", "high", "volume"))
    whole = cleaning.latest_price_per_day(prices).select("ticker", "date", "adj_close")
    assert latest.columns == whole.columns and latest.where("adj_close IS NULL").count() > 0
    assert latest.exceptAll(whole).count() == whole.exceptAll(latest).count() == 0


def test_invalid_reasons_sorted_and_distinct(spark, odd):
    rows = cleaning.invalid_price_rows(read_prices(spark, odd)).collect()
    assert rows
    for r in rows:
        assert list(r.reasons) == sorted(set(r.reasons)) and r.reasons
    assert len({r.seq for r in rows}) == len(rows)
