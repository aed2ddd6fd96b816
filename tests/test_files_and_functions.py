"""File readers, table conveniences and scalar functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockyard.functions import cast_columns, parse_date, split_field, strip_line
from stockyard.operators import industry, ranking
from stockyard.schema import EXPORT_HEADER, QUOTE_COLUMNS, QUOTES
from stockyard.session import work_path
from stockyard.sources import files, sinks
from stockyard.sources.tables import read_prices, read_stocks


@pytest.fixture(scope="module")
def quotes_rows():
    # Made-up quotes rows, one with a quoted comma and quote in the name.
    return [
        ("AAA", 1.0, 2.0, 2.0, 0.5, 2.5, 10.0, dt.date(2010, 1, 4), "NYSE", 'Alpha "A", Inc.', "Tech", "N/A"),
        ("NA", None, 3.5, 3.5, 3.0, 4.0, None, dt.date(2011, 2, 1), "NASDAQ", "Beta", "N/A", "Oil"),
    ]


def test_read_csv_checks_header(spark, quotes_rows):
    path = work_path(spark, "csv")
    sinks.write_csv(spark.createDataFrame(quotes_rows, QUOTES), path, header=True)
    back = files.read_csv(spark, path, QUOTES)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(quotes_rows, key=str)
    renamed = QUOTES.fieldNames()[::-1]
    wrong = spark.createDataFrame([], QUOTES).toDF(*renamed)
    other = work_path(spark, "csv-other")
    sinks.write_csv(spark.createDataFrame(quotes_rows, QUOTES).toDF(*renamed), other, header=True)
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        files.read_csv(spark, other, QUOTES).collect()
    assert wrong.columns == renamed


def test_read_csv_inferred_types(spark, quotes_rows):
    path = work_path(spark, "csv-inferred")
    sinks.write_csv(spark.createDataFrame(quotes_rows, QUOTES), path, header=True)
    types = dict(files.read_csv_inferred(spark, path).dtypes)
    assert types["close"] == "double" and types["ticker"] == "string" and types["date"] == "date"


def test_read_delimited_lines_drops_every_header(spark, quotes_rows):
    path = work_path(spark, "lines")
    text = [EXPORT_HEADER, "AAA,1.0,2.0,2.0,0.5,2.5,10.0,2010-01-04,NYSE,\"Alpha, Inc.\",Tech,N/A", EXPORT_HEADER]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(path)
    rows = files.read_delimited_lines(spark, path, QUOTES, header=EXPORT_HEADER).collect()
    assert len(rows) == 1 and rows[0].name == "Alpha, Inc." and rows[0].industry == "N/A"


def test_table_create_load_and_sql(spark, quotes_rows):
    location = work_path(spark, "table")
    files.create_external_table(spark, "test_quotes_table", QUOTES, location)
    df = spark.createDataFrame(quotes_rows, QUOTES)
    files.load_overwrite(df, "test_quotes_table")
    files.load_overwrite(df, "test_quotes_table")
    assert spark.table("test_quotes_table").count() == 2
    out = files.sql_over_view(df, "q", "SELECT ticker, count(*) AS n FROM q GROUP BY ticker ORDER BY ticker")
    assert [tuple(r) for r in out.collect()] == [("AAA", 1), ("NA", 1)]
    spark.sql("DROP TABLE test_quotes_table")


def test_scalar_functions(spark):
    df = spark.createDataFrame([(" \ta,b,c\r\n", "2017-02-31", "2017-02-28", "1.5", "x")], "l string, d1 string, d2 string, n string, bad string")
    r = df.select(
        strip_line("l").alias("s"),
        split_field(strip_line("l"), ",", 1).alias("f1"),
        split_field(strip_line("l"), ",", 5).alias("f5"),
        parse_date("d1").alias("d1"),
        parse_date("d2").alias("d2"),
    ).first()
    assert (r.s, r.f1, r.f5, r.d1, r.d2) == ("a,b,c", "b", "", None, dt.date(2017, 2, 28))
    lenient = cast_columns(df, {"n": "double", "bad": "double"}, lenient=True).first()
    assert (lenient.n, lenient.bad) == (1.5, None)
    with pytest.raises(PySparkException):
        cast_columns(df, {"bad": "double"}).collect()


def test_ranked_form_equals_aggregate_form(spark, sf001):
    prices, stocks = read_prices(spark, sf001), read_stocks(spark, sf001)
    ranked = [tuple(r) for r in ranking.industry_year_report_ranked(prices, stocks).collect()]
    direct = [tuple(r) for r in industry.industry_year_report(prices, stocks).collect()]
    assert ranked == direct


def test_shuffle_sizing_follows_input(spark, sf001):
    from stockyard.session import input_bytes, shuffle_partitions, size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, sf001) > 0
        n = size_shuffles(spark, sf001)
        assert n >= spark.sparkContext.defaultParallelism
        assert shuffle_partitions(spark) == n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_incomplete_output_is_refused(spark, quotes_rows):
    path = work_path(spark, "incomplete")
    # Uncommitted task output, as a stopped run leaves it.
    spark.createDataFrame(quotes_rows, QUOTES).write.csv(f"{path}/_temporary/0/task_0")
    assert not sinks.is_committed(spark, path)
    with pytest.raises(FileNotFoundError):
        sinks.read_committed_csv(spark, path, QUOTES, header=False)
    sinks.write_csv(spark.createDataFrame(quotes_rows, QUOTES), path, header=True)
    assert sinks.is_committed(spark, path)
    assert sinks.read_committed_csv(spark, path, QUOTES).count() == len(quotes_rows)
