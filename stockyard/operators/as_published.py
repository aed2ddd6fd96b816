"""The ticker-year report as it stood on past dates.

A bar known on one date may be restated later, so each version of a bar is valid
for a stretch of report dates: from the first one after it arrived until the
first one after its successor did.  A ticker-year changes only on the few report
dates on which one of its versions begins.  It is worked out on those and stands
as it is until the next.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import pct_change, year_of
from stockyard.operators.prepare import QUOTES_SQL, enrich
from stockyard.operators.ticker_year import REPORT_COLUMNS, ticker_year_summary

# Every 1 February, when the year before has been reported.
REPORT_DATES = [dt.date(year, 2, 1) for year in range(1999, 2022)]


def bar_versions(prices: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Each bar that was the latest of its ticker and day on a report date, valid for dates ``since`` to ``until - 1``.

    Both number the sorted ``dates``.  A bar is known on a date if it arrived before that day began.
    """
    days = F.array(*[F.lit(day) for day in dates])
    since = F.size(F.filter(days, lambda day: day.cast("timestamp") <= F.col("loaded_at")))
    known = prices.withColumn("since", since).where(F.col("since") < len(dates))
    bar = F.struct("low", "high", "close", "volume")
    versions = known.groupBy("ticker", "date", "since").agg(F.max_by(bar, F.struct("loaded_at", "seq")).alias("bar"))
    following = F.lead("since", 1, len(dates)).over(Window.partitionBy("ticker", "date").orderBy("since"))
    return versions.select("ticker", "date", "since", following.alias("until"), "bar.*")


def ticker_year_report_as_published(prices: DataFrame, stocks: DataFrame, report_dates: Sequence[dt.date] = REPORT_DATES) -> DataFrame:
    """``ticker_year_stats`` over the latest bars known on each report date, with that ``report_date``.

    Companies are taken as they are listed today.
    """
    dates = sorted(set(report_dates))
    # At most one change per report date.
    changes = F.collect_set("since").over(Window.partitionBy("ticker", "year"))
    versions = bar_versions(prices, dates).withColumn("year", year_of("date")).withColumn("changes", changes)
    valid = F.filter("changes", lambda change: (F.col("since") <= change) & (change < F.col("until")))
    summary = ticker_year_summary(versions.withColumn("change", F.explode(valid)), extra_keys=["change"])
    following = F.lead("change", 1, len(dates)).over(Window.partitionBy("ticker", "year").orderBy("change"))
    standing = enrich(summary.withColumn("until", following), stocks, witness="year", columns=["name"])
    day = F.get(F.array(*[F.lit(day) for day in dates]), F.col("number"))
    return (
        standing.withColumn("percentage_change", pct_change("first_close", "last_close"))
        .select(F.explode(F.sequence("change", F.col("until") - 1)).alias("number"), *REPORT_COLUMNS)
        .select(day.alias("report_date"), *REPORT_COLUMNS)
    )


# The same result stated independently as DuckDB SQL over the raw tables; the tests compare.
TICKER_YEAR_REPORT_AS_PUBLISHED_SQL = f"""
WITH d AS (SELECT make_date(y, 2, 1) AS report_date FROM range(1999, 2022) t(y)),
k AS (
  SELECT d.report_date, p.ticker, p.date, p.seq, p.low, p.high, p.close, p.volume
  FROM stock_prices p JOIN d ON p.loaded_at < d.report_date
  QUALIFY row_number() OVER (PARTITION BY d.report_date, p.ticker, p.date ORDER BY p.loaded_at DESC, p.seq DESC) = 1
), c AS (SELECT DISTINCT ticker, name FROM ({QUOTES_SQL}) q)
SELECT report_date, min(name) AS name, ticker, CAST(year(date) AS INTEGER) AS year, min(low) AS low, max(high) AS high,
       avg(volume) AS average_volume,
       (last(close ORDER BY date) FILTER (WHERE close IS NOT NULL) / nullif(first(close ORDER BY date) FILTER (WHERE close IS NOT NULL), 0) - 1) * 100
         AS percentage_change
FROM k JOIN c USING (ticker) GROUP BY report_date, ticker, year(date)
"""
