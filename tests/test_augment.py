"""Generator statistics, exact sizes and reproducibility under any partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stockyard.operators import augment, industry, prepare, ticker_year
from stockyard.plans import batch, jobs
from stockyard.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, QUOTE_COLUMNS, QUOTES
from stockyard.session import input_bytes, work_path
from stockyard.sources import sinks
from stockyard.sources.tables import read_prices, read_stocks
from tests.conftest import check_against_sql

N = 20_000
SEED = 11


@pytest.fixture(scope="module")
def quotes(spark, sf001):
    cached = prepare.prepare_quotes(read_prices(spark, sf001), read_stocks(spark, sf001)).cache()
    yield cached
    cached.unpersist()


def test_gaussian_statistics(quotes):
    draws = augment.gaussian_numeric_draws(quotes, N, SEED)
    assert draws.count() == N
    assert draws.columns == NUMERIC_COLUMNS
    fit = augment.fit_source(quotes)
    for c in NUMERIC_COLUMNS:
        mean, sigma = fit.moments[c]
        stats = draws.agg(
            F.avg(c), F.stddev_samp(c), F.count(F.when(F.abs(F.col(c) - mean) <= sigma, 1)), F.count(F.when(F.col(c).isNull(), 1))
        ).first()
        assert abs(stats[0] - mean) <= 5 * sigma / math.sqrt(N), c
        assert abs(stats[1] - sigma) <= 0.05 * sigma, c
        assert 0.65 <= stats[2] / N <= 0.72, c
        assert stats[3] == 0


def test_bootstrap_exact_size_and_membership(quotes):
    n = 3 * quotes.count()
    drawn = augment.bootstrap_categorical_rows(quotes, n, SEED)
    assert drawn.count() == n
    assert drawn.join(quotes.select(*CATEGORICAL_COLUMNS).distinct(), CATEGORICAL_COLUMNS, "left_anti").count() == 0
    total = quotes.count()
    hot, hot_rows = quotes.groupBy("ticker").count().orderBy(F.desc("count")).first()
    p = hot_rows / total
    share = drawn.where(F.col("ticker") == hot).count() / n
    assert abs(share - p) <= 5 * math.sqrt(p * (1 - p) / n)


def test_synthesis_reproducible_under_repartition(spark, quotes):
    first = augment.synthesize_quotes(quotes, 5_000, SEED)
    second = augment.synthesize_quotes(quotes.repartition(7), 5_000, SEED)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    assert first.columns == QUOTE_COLUMNS


def test_augment_row_count_and_source_kept(quotes):
    n = 1_000
    combined = augment.augment_quotes(quotes, n, SEED)
    assert combined.count() == quotes.count() + n
    synthetic = augment.synthesize_quotes(quotes, n, SEED)
    rest = combined.exceptAll(synthetic)
    assert rest.exceptAll(quotes.select(*QUOTE_COLUMNS)).count() == 0
    assert quotes.select(*QUOTE_COLUMNS).exceptAll(rest).count() == 0


def test_empty_source_fails(quotes):
    with pytest.raises(ValueError):
        augment.bootstrap_categorical_rows(quotes.where("false"), 10, SEED)


def test_ranges_cover_every_copy_and_draws_fall_into_them(spark, monkeypatch):
    # Made-up source: one tuple copied 1,000 times beside 50 other tuples.
    import datetime as dt

    from pyspark.sql import Row

    monkeypatch.setattr(augment, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(augment, "ROWS_PER_BLOCK", 70)
    day = dt.date(2010, 1, 4)
    rows = [Row(ticker="HOT", date=day, exchange="NYSE", name="Hot", sector="S", industry="I")] * 1000
    rows += [Row(ticker=f"T{i}", date=day, exchange="NYSE", name=None, sector="S", industry="I") for i in range(50)]
    source = spark.createDataFrame(rows).repartition(5)
    ranges = sorted(augment.position_ranges(source, CATEGORICAL_COLUMNS, len(rows)).select("start", "copies", "ticker").collect())
    assert [p for r in ranges for p in range(r.start, r.start + r.copies)] == list(range(len(rows)))
    assert sorted(augment.position_ranges(source.repartition(3), CATEGORICAL_COLUMNS, len(rows)).select("start", "copies", "ticker").collect()) == ranges

    holder = {p: r.ticker for r in ranges for p in range(r.start, r.start + r.copies)}
    positions = spark.range(3000).withColumn("position", augment._draw_position(SEED, len(rows))).collect()
    drawn = augment._bootstrap(source, 3000, SEED).select("id", "ticker").collect()
    assert {r.id: r.ticker for r in drawn} == {r.id: holder[r.position] for r in positions}
    assert len(drawn) == 3000


def test_augmented_reports_equal_sql_over_the_same_rows(spark, sf0001):
    quotes, fit, n = batch._quotes_and_fit(spark, sf0001)
    path = work_path(spark, "augmented-rows")
    augment.augment_quotes(quotes, n, batch.AUGMENT_SEED, fit).write.parquet(path)
    rows = f"SELECT *, NULL AS seq FROM read_parquet('{path.removeprefix('file:')}/*.parquet')"
    change = "(last_close - first_close) / nullif(first_close, 0) * 100"
    check_against_sql(batch.augmented_ticker_year_stats(spark, sf0001), sf0001, ticker_year._ticker_year_sql(change, quotes=rows))
    check_against_sql(batch.augmented_industry_year_report(spark, sf0001), sf0001, industry._industry_report_sql(rows), rel=1e-6)


def test_augmented_tables_take_little_room(spark, quotes):
    output = work_path(spark, "augmented-size")
    combined = jobs.write_augmented(quotes.limit(5_000), 5_000, SEED, f"{output}/combined", f"{output}/synthetic")
    assert combined.count() == 10_000
    sinks.write_csv(combined, f"{output}/plain")
    assert input_bytes(spark, f"{output}/combined") < 0.6 * input_bytes(spark, f"{output}/plain")
    plain = sinks.read_committed_csv(spark, f"{output}/plain", QUOTES)
    assert combined.exceptAll(plain).count() == plain.exceptAll(combined).count() == 0
