"""Streaming and incremental jobs end where the batch queries do, across stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockyard.operators import cleaning, industry, prepare, ticker_year
from stockyard.plans import incremental
from stockyard.session import work_path
from stockyard.sources.tables import read_prices, read_stocks
from stockyard.streaming import changelog
from stockyard.streaming import prices as price_stream
from tests.conftest import check_against_sql


def land(prices, landing, low, high, tag):
    """Write bars with low < seq <= high as one arrival file under ``landing``."""
    part = prices.where((F.col("seq") > low) & (F.col("seq") <= high)).orderBy("seq")
    part.coalesce(1).write.parquet(f"{landing}/arrival={tag}")


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    """The sf0.001 bars landed as four seq-ordered files, half now and half later."""
    prices = read_prices(spark, sf0001)
    top = prices.agg(F.max("seq")).first()[0]
    cuts = [-1, top // 4, top // 2, 3 * top // 4, top]
    return sf0001, prices, cuts


def run_in_two_waves(spark, staged, start):
    folder, prices, cuts = staged
    landing = work_path(spark, "landing")
    for k in range(2):
        land(prices, landing, cuts[k], cuts[k + 1], k)
    for q in start(landing):
        q.awaitTermination()
    for k in range(2, 4):
        land(prices, landing, cuts[k], cuts[k + 1], k)
    for q in start(landing):
        q.awaitTermination()


def test_streaming_prepare_quotes(spark, staged):
    folder = staged[0]
    stocks = read_stocks(spark, folder)
    sink, cp = work_path(spark, "q"), work_path(spark, "cp")
    run_in_two_waves(spark, staged, lambda l: [price_stream.start_prepare_quotes(spark, l, stocks, sink, cp)])
    check_against_sql(spark.read.parquet(sink), folder, prepare.PREPARE_QUOTES_SQL)


def test_streaming_dedupe(spark, staged):
    folder = staged[0]
    sink, cp = work_path(spark, "d"), work_path(spark, "cp")
    run_in_two_waves(spark, staged, lambda l: [price_stream.start_dedupe_prices(spark, l, sink, cp)])
    check_against_sql(changelog.read_appended(spark, sink), folder, cleaning.DEDUPE_PRICE_ROWS_SQL)


def test_streaming_invalid_rows(spark, staged):
    folder = staged[0]
    bad, good, cp = work_path(spark, "b"), work_path(spark, "g"), work_path(spark, "cp")
    run_in_two_waves(spark, staged, lambda l: price_stream.start_invalid_price_rows(spark, l, bad, good, cp))
    check_against_sql(changelog.read_appended(spark, bad), folder, cleaning.INVALID_PRICE_ROWS_SQL)
    total = read_prices(spark, folder).dropDuplicates(["seq"]).count()
    assert spark.read.parquet(bad).count() + spark.read.parquet(good).count() == total


def test_streaming_latest(spark, staged):
    folder = staged[0]
    table, cp = work_path(spark, "l"), work_path(spark, "cp")
    run_in_two_waves(spark, staged, lambda l: [price_stream.start_latest_price_per_day(spark, l, table, cp)])
    check_against_sql(price_stream.read_latest_price_per_day(spark, table), folder, cleaning.LATEST_PRICE_PER_DAY_SQL)


def test_streaming_reports(spark, staged):
    folder = staged[0]
    stocks = read_stocks(spark, folder)
    t1, c1, t2, c2 = (work_path(spark, n) for n in ("t", "c", "i", "d"))
    run_in_two_waves(spark, staged, lambda l: [
        price_stream.start_ticker_year_stats(spark, l, stocks, t1, c1),
        price_stream.start_industry_year_report(spark, l, stocks, t2, c2),
    ])
    check_against_sql(price_stream.read_ticker_year_stats(spark, t1), folder, ticker_year.TICKER_YEAR_STATS_SQL)
    check_against_sql(
        price_stream.read_industry_year_report(spark, t2), folder, industry.INDUSTRY_YEAR_REPORT_SQL, ordered=True
    )


def test_incremental_runs_repeated_and_split(spark, staged):
    folder, prices, cuts = staged
    stocks = read_stocks(spark, folder)
    quotes_root, report_root = work_path(spark, "iq"), work_path(spark, "ir")
    for cut in (cuts[1], cuts[1], cuts[3], None, None):
        incremental.incremental_prepare_quotes(spark, prices, stocks, quotes_root, upto_seq=cut)
        incremental.incremental_ticker_year_stats(spark, prices, stocks, report_root, upto_seq=cut)
    check_against_sql(incremental.read_incremental_quotes(spark, quotes_root), folder, prepare.PREPARE_QUOTES_SQL)
    check_against_sql(
        incremental.read_incremental_ticker_year_stats(spark, report_root), folder, ticker_year.TICKER_YEAR_STATS_SQL
    )


def test_stopped_run_leaves_no_rows(spark, staged):
    folder, prices, cuts = staged
    stocks = read_stocks(spark, folder)
    root = work_path(spark, "stopped")
    incremental.incremental_prepare_quotes(spark, prices, stocks, root, upto_seq=cuts[1])
    # A run that wrote its rows but stopped before its commit record.
    incremental._write_run(prepare.prepare_quotes(prices, stocks), root, 10**12)
    assert incremental.read_incremental_quotes(spark, root).count() < prepare.prepare_quotes(prices, stocks).count()
    incremental.incremental_prepare_quotes(spark, prices, stocks, root)
    check_against_sql(incremental.read_incremental_quotes(spark, root), folder, prepare.PREPARE_QUOTES_SQL)


def test_upsert_any_boundaries(spark, staged):
    folder, prices, _ = staged
    for unit in ("year", "month"):
        root = work_path(spark, f"curated-{unit}")
        incremental.upsert_daily_prices(spark, prices, root, unit=unit, max_batches=2)
        incremental.upsert_daily_prices(spark, prices, root, unit=unit, max_batches=2)
        if unit == "year":
            incremental.upsert_daily_prices(spark, prices, root, unit=unit)
            check_against_sql(incremental.read_curated_prices(spark, root), folder, cleaning.LATEST_PRICE_PER_DAY_SQL)


def test_compaction_keeps_results(spark, staged):
    folder, prices, cuts = staged
    stocks = read_stocks(spark, folder)
    curated, report, quotes = work_path(spark, "cc"), work_path(spark, "cr"), work_path(spark, "cq")
    incremental.upsert_daily_prices(spark, prices, curated, unit="year", max_batches=4)
    incremental.compact_curated_prices(spark, curated)
    incremental.upsert_daily_prices(spark, prices, curated, unit="year")
    check_against_sql(incremental.read_curated_prices(spark, curated), folder, cleaning.LATEST_PRICE_PER_DAY_SQL)
    for cut in (cuts[2], None):
        incremental.incremental_ticker_year_stats(spark, prices, stocks, report, upto_seq=cut)
        incremental.compact_ticker_year_stats(spark, report)
        incremental.incremental_prepare_quotes(spark, prices, stocks, quotes, upto_seq=cut)
        incremental.compact(spark, quotes)
    check_against_sql(
        incremental.read_incremental_ticker_year_stats(spark, report), folder, ticker_year.TICKER_YEAR_STATS_SQL
    )
    check_against_sql(incremental.read_incremental_quotes(spark, quotes), folder, prepare.PREPARE_QUOTES_SQL)


def test_changelog_compaction_between_restarts(spark, staged):
    folder, prices, cuts = staged
    landing, table, cp = work_path(spark, "land"), work_path(spark, "lt"), work_path(spark, "lcp")
    for k in range(4):
        land(prices, landing, cuts[k], cuts[k + 1], k)
        price_stream.start_latest_price_per_day(spark, landing, table, cp).awaitTermination()
        if k == 1:
            price_stream.compact_latest_price_per_day(spark, table)
    check_against_sql(price_stream.read_latest_price_per_day(spark, table), folder, cleaning.LATEST_PRICE_PER_DAY_SQL)


def test_streaming_refuses_repeated_listing(spark, odd):
    from pyspark.errors import StreamingQueryException

    prices, stocks = read_prices(spark, odd), read_stocks(spark, odd)
    landing, sink, cp = work_path(spark, "odd-land"), work_path(spark, "odd-q"), work_path(spark, "odd-cp")
    prices.orderBy("seq").coalesce(1).write.parquet(f"{landing}/arrival=0")
    query = price_stream.start_prepare_quotes(spark, landing, stocks, sink, cp)
    with pytest.raises(StreamingQueryException, match="company listings"):
        query.awaitTermination()


def test_streams_over_odd_copies(spark, odd):
    prices = read_prices(spark, odd)
    top = prices.agg(F.max("seq")).first()[0]
    landing = work_path(spark, "odd-copies")
    clean, cp1 = work_path(spark, "oc"), work_path(spark, "ocp")
    bad, good, cp2 = work_path(spark, "ob"), work_path(spark, "og"), work_path(spark, "obcp")
    latest, cp3 = work_path(spark, "ol"), work_path(spark, "olcp")
    for k, (lo, hi) in enumerate(((-1, top // 3), (top // 3, 2 * top // 3), (2 * top // 3, top))):
        land(prices, landing, lo, hi, k)
        price_stream.start_dedupe_prices(spark, landing, clean, cp1).awaitTermination()
        for q in price_stream.start_invalid_price_rows(spark, landing, bad, good, cp2):
            q.awaitTermination()
        price_stream.start_latest_price_per_day(spark, landing, latest, cp3).awaitTermination()
    check_against_sql(changelog.read_appended(spark, clean), odd, cleaning.DEDUPE_PRICE_ROWS_SQL)
    check_against_sql(changelog.read_appended(spark, bad), odd, cleaning.INVALID_PRICE_ROWS_SQL)
    check_against_sql(price_stream.read_latest_price_per_day(spark, latest), odd, cleaning.LATEST_PRICE_PER_DAY_SQL)


def test_files_landing_out_of_order_lose_no_bar(spark, staged):
    folder, prices, cuts = staged
    landing, clean, cp = work_path(spark, "late"), work_path(spark, "late-clean"), work_path(spark, "late-cp")
    for k in (1, 2, 3, 0):
        land(prices, landing, cuts[k], cuts[k + 1], k)
        price_stream.start_dedupe_prices(spark, landing, clean, cp).awaitTermination()
    check_against_sql(changelog.read_appended(spark, clean), folder, cleaning.DEDUPE_PRICE_ROWS_SQL)


def test_upsert_takes_bars_that_arrive_later_in_a_merged_year(spark, staged):
    folder, prices, cuts = staged
    root = work_path(spark, "mid-year")
    incremental.upsert_daily_prices(spark, prices.where(F.col("seq") <= cuts[2]), root, unit="year")
    incremental.upsert_daily_prices(spark, prices, root, unit="year")
    check_against_sql(incremental.read_curated_prices(spark, root), folder, cleaning.LATEST_PRICE_PER_DAY_SQL)


def test_stop_before_the_first_record_and_second_compaction(spark, staged):
    folder, prices, _ = staged
    stocks, root = read_stocks(spark, folder), work_path(spark, "first-stop")
    # A first run that stopped while writing its commit record leaves an empty folder.
    spark.createDataFrame([], "value string").write.text(f"{root}/commits")
    incremental.incremental_prepare_quotes(spark, prices, stocks, root)
    for _ in range(2):
        incremental.compact(spark, root)
    check_against_sql(incremental.read_incremental_quotes(spark, root), folder, prepare.PREPARE_QUOTES_SQL)
