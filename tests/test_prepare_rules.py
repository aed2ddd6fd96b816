"""Listing validation: a ticker with bars and several listings fails every quotes job."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockyard.operators import industry, prepare, ticker_year
from stockyard.plans import batch, jobs
from stockyard.session import work_path
from stockyard.sources.tables import read_prices, read_stocks


def test_repeated_listing_with_bars_fails_lazily(spark, odd):
    prices, stocks = read_prices(spark, odd), read_stocks(spark, odd)
    for report in (prepare.prepare_quotes, ticker_year.ticker_year_stats, industry.industry_year_report):
        with pytest.raises(PySparkException, match="company listings"):
            report(prices, stocks).collect()


def test_repeated_listing_fails_before_writing(spark, odd):
    output = work_path(spark, "refused")
    with pytest.raises(prepare.RepeatedCompanyError):
        jobs.run_prepare_quotes(spark, odd, output)
    from stockyard.sources.sinks import path_exists

    assert not path_exists(spark, output)


def test_repeated_listing_without_bars_is_accepted(spark, sf001):
    prices, stocks = read_prices(spark, sf001), read_stocks(spark, sf001)
    # A made-up listing for a ticker that has no bars, listed twice.
    extra = spark.createDataFrame([("ZZ-NO-BARS", "NYSE", "Nobody Inc", "", None)], stocks.schema)
    doubled = stocks.unionByName(extra).unionByName(extra)
    assert prepare.prepare_quotes(prices, doubled).count() == prepare.prepare_quotes(prices, stocks).count()


def test_failure_law_matches_duplicate_report(spark, odd, sf001):
    for folder in (odd, sf001):
        dups = batch.duplicate_company_tickers(spark, folder)
        should_fail = dups.where("has_prices").count() > 0
        try:
            batch.prepare_quotes(spark, folder).count()
            failed = False
        except (prepare.RepeatedCompanyError, PySparkException):
            failed = True
        assert failed == should_fail


def test_row_count_law(spark, sf001):
    prices, stocks = read_prices(spark, sf001), read_stocks(spark, sf001)
    listed = stocks.select("ticker").distinct()
    expected = prices.join(listed, "ticker", "left_semi").count()
    assert prepare.prepare_quotes(prices, stocks).count() == expected


def test_normalize_is_idempotent(spark, odd):
    stocks = read_stocks(spark, odd)
    once = prepare.normalize_categories(stocks)
    twice = prepare.normalize_categories(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_clean_names_keeps_length(spark, odd):
    stocks = read_stocks(spark, odd)
    cleaned = prepare.clean_company_names(stocks)
    pairs = stocks.select(F.length("name").alias("a")).collect(), cleaned.select(F.length("name").alias("a")).collect()
    assert sorted(map(str, pairs[0])) == sorted(map(str, pairs[1]))


def test_dominant_ticker_is_split_over_tasks(spark, sf001):
    """Without a broadcast, one ticker's bars must not meet in one join task."""
    prices, stocks = read_prices(spark, sf001), read_stocks(spark, sf001)
    ticker = stocks.join(prices, "ticker", "left_semi").first()["ticker"]
    hot = prices.withColumn("ticker", F.when(F.col("seq") % 10 < 9, ticker).otherwise(F.col("ticker"))).repartition(8)
    listed = stocks.dropDuplicates(["ticker"])
    plain = prepare.quotes_from(hot, listed)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        path = work_path(spark, "split-join")
        prepare.quotes_from(hot, listed).withColumn("task", F.spark_partition_id()).write.parquet(path)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    tasks = spark.read.parquet(path).where(F.col("ticker") == ticker).groupBy("task").count().collect()
    assert len(tasks) > 1
    assert sum(t["count"] for t in tasks) == plain.where(F.col("ticker") == ticker).count()
