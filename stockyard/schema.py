"""Declared schemas of the raw tables, the quotes table and the reports."""

from pyspark.sql import types as T

# Raw daily price bars as the feed delivers them.
PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Company listings, one row per listing.
STOCKS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

# One text line of an exported CSV file.
QUOTE_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BAR_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
COMPANY_COLUMNS = ["exchange", "name", "sector", "industry"]
NUMERIC_COLUMNS = ["open", "close", "adj_close", "low", "high", "volume"]
CATEGORICAL_COLUMNS = ["ticker", "date", "exchange", "name", "sector", "industry"]

# The enriched quotes table: a bar joined to its company.
QUOTE_COLUMNS = BAR_COLUMNS + COMPANY_COLUMNS
QUOTES = T.StructType(
    [f for f in PRICES.fields if f.name in BAR_COLUMNS]
    + [f for f in STOCKS.fields if f.name in COMPANY_COLUMNS]
)

# Header line of every exported quotes CSV file: the 12 quotes columns in order.
EXPORT_HEADER = ",".join(QUOTE_COLUMNS)

# Text standing for a missing company attribute.
MISSING = "N/A"

TICKER_YEAR_REPORT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("average_volume", T.DoubleType()),
        T.StructField("percentage_change", T.DoubleType()),
    ]
)

INDUSTRY_YEAR_REPORT = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("max_percentage", T.DoubleType()),
        T.StructField("max_ticker_percentage", T.StringType()),
        T.StructField("max_volume", T.DoubleType()),
        T.StructField("max_ticker_volume", T.StringType()),
    ]
)
INDUSTRY_YEAR_REPORT_BY_EXCHANGE = T.StructType([T.StructField("exchange", T.StringType()), *INDUSTRY_YEAR_REPORT.fields])
