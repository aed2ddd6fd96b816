"""Comparison of the quotes export with the price feed, day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import year_of
from stockyard.operators.prepare import LATEST_BARS_SQL
from stockyard.schema import NUMERIC_COLUMNS
from stockyard.sources.export import PARSE_QUOTE_LINES_SQL


def compare_days(exported: DataFrame, prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """One row per ticker and day that either side has: ``exported`` and ``fed``, its values there, and ``difference``.

    Of several export lines for a day the last one counts, of several bars the
    latest version; bars of unlisted tickers are left out, as the export never
    holds them.  ``difference`` is ``not_exported``, ``not_fed`` or ``values``, and
    null where both sides agree.  Both sides meet in one aggregation, which also
    matches lines without a ticker.
    """
    values = F.struct(*NUMERIC_COLUMNS)
    lines = exported.select("ticker", "date", values.alias("exported"), F.struct("file", "line_no").alias("line"))
    listed = prices.join(stocks.select("ticker"), "ticker", "left_semi")
    bars = listed.select("ticker", "date", values.alias("fed"), F.struct("loaded_at", "seq").alias("version"))
    days = lines.unionByName(bars, allowMissingColumns=True).groupBy("ticker", "date").agg(
        F.max_by("exported", "line").alias("exported"), F.max_by("fed", "version").alias("fed")
    )
    equal = reduce(lambda a, b: a & b, (F.col(f"exported.{name}").eqNullSafe(F.col(f"fed.{name}")) for name in NUMERIC_COLUMNS))
    difference = F.when(F.col("exported").isNull(), "not_exported").when(F.col("fed").isNull(), "not_fed").when(~equal, "values")
    return days.withColumn("difference", difference)


def yearly_differences(days: DataFrame) -> DataFrame:
    """Per ticker and year of compared days: days on each side, shared and equal ones, and the largest gap between closes in percent."""
    close = F.col("fed.close")
    gap = F.abs(F.col("exported.close") - close) / F.abs(F.when(close != 0, close)) * 100
    return days.groupBy("ticker", year_of("date").alias("year")).agg(
        F.count("exported").alias("export_days"),
        F.count("fed").alias("feed_days"),
        F.count_if(F.col("exported").isNotNull() & F.col("fed").isNotNull()).alias("shared_days"),
        F.count_if(F.col("difference").isNull()).alias("equal_days"),
        F.max(gap).alias("largest_close_gap"),
    )


# The same result stated independently as DuckDB SQL over the raw tables; the tests compare.
_SAME_VALUES_SQL = " AND ".join(f"e.{name} IS NOT DISTINCT FROM f.{name}" for name in NUMERIC_COLUMNS)
RECONCILE_EXPORT_WITH_PRICES_SQL = f"""
WITH e AS (
  SELECT *, true AS present FROM ({PARSE_QUOTE_LINES_SQL}) q
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file DESC, line_no DESC) = 1
), f AS (SELECT *, true AS present FROM {LATEST_BARS_SQL} b WHERE ticker IN (SELECT ticker FROM stocks))
SELECT coalesce(e.ticker, f.ticker) AS ticker, CAST(year(coalesce(e.date, f.date)) AS INTEGER) AS year,
       count(e.present) AS export_days, count(f.present) AS feed_days,
       count(*) FILTER (WHERE e.present AND f.present) AS shared_days,
       count(*) FILTER (WHERE e.present AND f.present AND {_SAME_VALUES_SQL}) AS equal_days,
       max(abs(e.close - f.close) / nullif(abs(f.close), 0) * 100) AS largest_close_gap
FROM e FULL JOIN f ON e.ticker = f.ticker AND e.date = f.date
GROUP BY ALL
"""
