"""Readers for the raw tables, always with a declared schema.

A declared schema means no inference pass over the data and a stable plan;
selecting only the needed columns afterwards lets Catalyst prune the Parquet
read down to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.schema import PRICES, QUOTE_LINES, STOCKS

TABLE_SCHEMAS = {
    "stock_prices": PRICES,
    "stocks": STOCKS,
    "quote_lines": QUOTE_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the raw Parquet tables under ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_prices")


def read_stocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stocks")


def read_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_lines")
