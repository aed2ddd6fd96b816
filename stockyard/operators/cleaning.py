"""Cleaning the raw bars: re-deliveries, restatements, validity and lateness.

Rows sharing a ``seq`` are exact copies, so deduplicating on ``seq`` alone is
the same as comparing all columns, and shuffles one uniformly spread key.
Restatements are resolved with an ``max_by`` aggregate per ``(ticker, date)``
rather than a window, so each map task collapses its own copies of a hot
ticker's day before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stockyard.schema import PRICES

PRICE_COLUMNS = PRICES.fieldNames()

# Names of the validity checks, in ascending order.
CHECKS = ["low_above_high", "missing_value", "zero_open"]


def dedupe_price_rows(prices: DataFrame) -> DataFrame:
    """One row per distinct bar (rows sharing a ``seq`` are identical)."""
    return prices.dropDuplicates(["seq"]).select(*PRICE_COLUMNS)


def latest_price_per_day(prices: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Per ``(ticker, date)`` the bar with the greatest ``loaded_at``, then ``seq``.

    A later bar wins even where its values are NULL.  With ``values``, the result
    has only these columns besides ticker and date, and only they are shuffled.
    """
    bar = F.struct(*(PRICE_COLUMNS if values is None else values))
    version = F.struct("loaded_at", "seq")
    latest = prices.groupBy("ticker", "date").agg(F.max_by(bar, version).alias("bar"))
    return latest.select("bar.*") if values is None else latest.select("ticker", "date", "bar.*")


def failed_checks(open_="open", close="close", low="low", high="high", volume="volume") -> Column:
    """Sorted array of the names of the checks a bar fails (empty when it passes)."""
    o, c, lo, hi, v = (F.col(x) for x in (open_, close, low, high, volume))
    flags = {
        "low_above_high": lo.isNotNull() & hi.isNotNull() & (lo > hi),
        "missing_value": o.isNull() | c.isNull() | lo.isNull() | hi.isNull() | v.isNull(),
        "zero_open": o.isNotNull() & (o == 0),
    }
    return F.array_compact(F.array(*[F.when(flags[name], F.lit(name)) for name in CHECKS]))


def invalid_price_rows(prices: DataFrame) -> DataFrame:
    """Distinct bars failing a validity check, with every failed check named."""
    flagged = prices.select("seq", "ticker", "date", failed_checks().alias("reasons"))
    return flagged.where(F.size("reasons") > 0).dropDuplicates(["seq"])


def valid_price_rows(prices: DataFrame) -> DataFrame:
    """The bars that pass every validity check (copies kept)."""
    return prices.where(F.size(failed_checks()) == 0)


def is_on_time(grace_days: int = 3) -> Column:
    """A bar is on time when it arrived before midnight of ``date + grace_days``."""
    return F.col("loaded_at") < F.date_add("date", grace_days).cast("timestamp")


def on_time_bars(prices: DataFrame, grace_days: int = 3) -> tuple[DataFrame, Observation]:
    """Bars that arrived on time, and an observation counting the late ones dropped.

    The count is gathered while the filtered rows are produced (no extra
    pass); read it with ``observation.get["late_bars"]`` after an action.
    """
    observation = Observation("late_bars")
    late = ~is_on_time(grace_days)
    observed = prices.observe(observation, F.count(F.when(late, 1)).alias("late_bars"))
    return observed.where(is_on_time(grace_days)), observation


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare.
DEDUPE_PRICE_ROWS_SQL = "SELECT DISTINCT * FROM stock_prices"

LATEST_PRICE_PER_DAY_SQL = """
SELECT ticker, open, close, adj_close, low, high, volume, date, seq, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, seq DESC) AS rn
  FROM stock_prices
) t
WHERE rn = 1
"""

INVALID_PRICE_ROWS_SQL = """
SELECT seq, ticker, date, reasons FROM (
  SELECT DISTINCT seq, ticker, date,
         list_filter([
           CASE WHEN low IS NOT NULL AND high IS NOT NULL AND low > high THEN 'low_above_high' END,
           CASE WHEN open IS NULL OR close IS NULL OR low IS NULL OR high IS NULL OR volume IS NULL
                THEN 'missing_value' END,
           CASE WHEN open = 0 THEN 'zero_open' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM stock_prices
) t
WHERE len(reasons) > 0
"""


def weekdays_between(first: Column, last: Column) -> Column:
    """Monday-to-Friday days from ``first`` to ``last`` inclusive (0 when ``last`` precedes ``first``)."""
    span = F.datediff(last, first) + 1
    full_weeks = F.floor(span / 7)
    rest = span % 7
    start_dow = F.dayofweek(first) - 1  # 0 = Sunday ... 6 = Saturday
    # The days after the full weeks: offsets 0..rest-1 from the first day.
    offsets = F.sequence(F.lit(0), F.lit(6))
    rest_weekdays = F.size(F.filter(offsets, lambda k: (k < rest) & ~F.pmod(start_dow + k, F.lit(7)).isin(0, 6)))
    return F.when(span > 0, full_weeks * 5 + rest_weekdays).otherwise(F.lit(0)).cast("int")


def ticker_year_missing_days(prices: DataFrame) -> DataFrame:
    """Per ticker and year: trading days with a bar, and weekdays in the covered span without one.

    The span runs from the year's first to its last bar; market holidays
    count as missing weekdays.  Copies and restatements of a day count once.
    """
    days = prices.select("ticker", "date").distinct()
    per_year = days.groupBy("ticker", F.year("date").cast("int").alias("year")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("trading_days")
    )
    weekdays = weekdays_between(F.col("first_date"), F.col("last_date"))
    return per_year.select(
        "ticker", "year", "first_date", "last_date", "trading_days",
        weekdays.alias("weekdays"),
        (weekdays - F.col("trading_days")).cast("int").alias("missing_weekdays"),
    )


TICKER_YEAR_MISSING_DAYS_SQL = """
SELECT ticker, year, first_date, last_date, trading_days, weekdays,
       CAST(weekdays - trading_days AS INTEGER) AS missing_weekdays
FROM (
  SELECT ticker, year, first_date, last_date, trading_days,
         CAST((SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) AS g(d)
               WHERE dayofweek(d) NOT IN (0, 6)) AS INTEGER) AS weekdays
  FROM (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT date) AS trading_days
    FROM stock_prices
    GROUP BY ticker, year(date)
  ) y
) w
"""
