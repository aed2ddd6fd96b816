"""Small hand-made tables and folders derived from the test data.

The golden rows below are made up for the tests: a few tickers arranged so
that the report variants give different answers.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.schema import PRICES, STOCKS

# ticker, open, close, adj_close, low, high, volume, date, seq
GOLDEN_BARS = [
    ("AAA", 12, 15, 15, 11, 16, 300, "2017-06-01", 1),
    ("AAA", 14, 12, 12, 11, 15, 200, "2017-12-29", 2),
    ("AAA", 8, 10, 10, 7, 11, 100, "2017-01-03", 3),
    ("AAA", 16, 14, 14, 13, 17, 202, "2017-09-01", 4),
    ("BBB", 20, 22, 22, 19, 23, 500, "2017-01-03", 5),
    ("BBB", 25, 20, 20, 18, 26, 100, "2017-12-29", 6),
    ("AAA", 10, 9, 9, 8, 10, 50, "2018-01-02", 7),
    ("BBB", 20, 30, 30, 20, 31, 700, "2018-01-02", 8),
    ("CCC", 5, 5, 5, 5, 5, 0, "2018-03-01", 9),
    ("QQQ", 1, 1, 1, 1, 1, 1, "2018-03-01", 10),
]

GOLDEN_COMPANIES = [
    ("AAA", "NYSE", "ALPHA CORP", "TECH", "SOFTWARE"),
    ("BBB", "NASDAQ", "BETA, INC.", "TECH", "SOFTWARE"),
    ("CCC", "NYSE", "GAMMA FUND", "", None),
    ("ZZZ", "NYSE", "NO PRICES", "ENERGY", "OIL"),
]


def bars_frame(spark: SparkSession, rows) -> DataFrame:
    data = []
    for ticker, o, c, a, lo, hi, v, d, seq in rows:
        day = dt.date.fromisoformat(d)
        arrived = dt.datetime.combine(day, dt.time(20, 0)) + dt.timedelta(days=1)
        data.append((ticker, *(None if x is None else float(x) for x in (o, c, a, lo, hi, v)), day, seq, arrived))
    return spark.createDataFrame(data, PRICES)


def golden(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return bars_frame(spark, GOLDEN_BARS), spark.createDataFrame(GOLDEN_COMPANIES, STOCKS)


def odd_single_listing_folder(spark: SparkSession, odd: str) -> str:
    """A copy of the odd tables in which each ticker keeps only its smallest listing."""
    out = tempfile.mkdtemp(prefix="stockyard-odd-")
    stocks = spark.read.parquet(os.path.join(odd, "stocks.parquet"))
    first = stocks.groupBy("ticker").agg(F.min(F.struct(*stocks.columns)).alias("s")).select("s.*")
    first.write.mode("overwrite").parquet(os.path.join(out, "stocks.parquet"))
    for name in ("stock_prices", "quote_lines"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.mode("overwrite").parquet(
            os.path.join(out, f"{name}.parquet")
        )
    return out
