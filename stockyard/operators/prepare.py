"""Preparation: validate company listings and join daily bars to them.

The company table is a dimension keyed by ticker.  A ticker that has bars
must have exactly one listing; otherwise the join would multiply bars, so
every job built on the join fails instead.  The check rides inside the join
itself (no extra pass over the bars): the dimension carries its listing
count, and a joined row whose ticker has several listings raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions import clean_name, fill_missing_text
from stockyard.schema import BAR_COLUMNS, COMPANY_COLUMNS, QUOTE_COLUMNS, STOCKS
from stockyard.session import stored, work_path

class RepeatedCompanyError(ValueError):
    """A ticker that has bars is listed more than once in the company table."""


def company_dimension(stocks: DataFrame) -> DataFrame:
    """One row per ticker: its listing count and attributes, missing text as ``'N/A'``.

    When a ticker is listed once, every aggregate below returns that listing's
    value; tickers listed more than once are only kept so the join can refuse them.
    """
    return stocks.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("listings"),
        *[fill_missing_text(F.min(c)).alias(c) for c in COMPANY_COLUMNS],
    )


def _single_listing_guard(witness: Column) -> Column:
    # ``witness`` is a column of the fact side other than the ticker.  Tying the
    # predicate to both sides keeps the optimizer from moving it onto the
    # company table alone, where it would also reject tickers without bars.
    message = F.concat(
        F.lit("ticker '"),
        F.col("ticker"),
        F.lit("' has bars ("),
        witness.cast("string"),
        F.lit(") but "),
        F.col("listings").cast("string"),
        F.lit(" company listings"),
    )
    return F.when(F.col("listings") > 1, F.raise_error(message)).otherwise(F.lit(True))


def join_dimension(facts: DataFrame, dim: DataFrame, witness: str, columns=COMPANY_COLUMNS) -> DataFrame:
    """Inner-join rows keyed by ``ticker`` to a ``company_dimension``'s ``columns``.

    Rows whose ticker has no listing are dropped; a row whose ticker has two or
    more listings fails the job.  ``witness`` names a non-key column of
    ``facts``.  The join strategy is left to Spark: the dimension is broadcast
    when its measured size is under the broadcast threshold, otherwise both
    sides shuffle on ticker and adaptive execution splits a hot ticker.
    """
    joined = facts.join(dim.select("ticker", "listings", *columns), "ticker", "inner")
    return joined.where(_single_listing_guard(F.col(witness))).drop("listings")


def enrich(facts: DataFrame, stocks: DataFrame, witness: str, columns=COMPANY_COLUMNS) -> DataFrame:
    """``join_dimension`` against the company table ``stocks`` as listed."""
    return join_dimension(facts, company_dimension(stocks), witness, columns)


def settled(dim: DataFrame) -> DataFrame:
    """The company dimension as stored rows, whose exact size Spark knows when it plans a join."""
    return stored(dim, work_path(dim.sparkSession, "companies"))


def join_all_bars(facts: DataFrame, stocks: DataFrame, witness: str, columns=COMPANY_COLUMNS) -> DataFrame:
    """Join every bar (not pre-aggregated rows) to its company, safe against a hot ticker.

    Spark broadcasts the dimension when its stored size is under the broadcast
    threshold.  Otherwise both sides shuffle on ticker, and adaptive execution
    splits a hot ticker's bars over several tasks.
    """
    return join_dimension(facts, settled(company_dimension(stocks)), witness, columns)


def quotes_from(prices: DataFrame, stocks: DataFrame, extra=()) -> DataFrame:
    """The quotes rows (12 columns plus ``extra`` bar columns), lazily validated."""
    bars = prices.select(*BAR_COLUMNS, *extra)
    return join_all_bars(bars, stocks, "date").select(*QUOTE_COLUMNS, *extra)


def price_tickers(prices: DataFrame) -> DataFrame:
    """Distinct tickers of the bars; deduplicated map-side before the shuffle."""
    return prices.select("ticker").distinct()


def repeated_tickers(stocks: DataFrame) -> DataFrame:
    return stocks.groupBy("ticker").count().where(F.col("count") > 1).select("ticker")


def assert_single_listing(prices: DataFrame, stocks: DataFrame) -> None:
    """Raise ``RepeatedCompanyError`` if a ticker with bars has several listings.

    Used before a job writes, so a failing job leaves earlier output alone.
    """
    hits = prices.select("ticker").join(repeated_tickers(stocks), "ticker", "left_semi")
    found = hits.limit(1).collect()
    if found:
        raise RepeatedCompanyError(f"ticker {found[0].ticker!r} has bars but several company listings")


def prepare_quotes(prices: DataFrame, stocks: DataFrame, clean_names: bool = False) -> DataFrame:
    """The enriched quotes table: every bar whose ticker is listed, with its company.

    Missing company text becomes ``'N/A'``; repeated bars stay repeated.  With
    ``clean_names`` the commas in names become spaces.
    """
    source = stocks.withColumn("name", clean_name("name")) if clean_names else stocks
    return quotes_from(prices, source)


def listed_companies_with_prices(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Company rows whose ticker has at least one bar, exactly as listed."""
    return stocks.join(price_tickers(prices), "ticker", "left_semi").select(*STOCKS.fieldNames())


def duplicate_company_tickers(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Tickers listed more than once, with whether bars exist for them."""
    listing = F.struct(*STOCKS.fieldNames())
    dups = (
        stocks.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct(listing).alias("distinct_listings"))
        .where(F.col("listings") > 1)
    )
    traded = price_tickers(prices).withColumn("has_prices", F.lit(True))
    return dups.join(traded, "ticker", "left").select(
        "ticker", "listings", "distinct_listings", F.coalesce("has_prices", F.lit(False)).alias("has_prices")
    )


def unmatched_price_tickers(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Tickers with bars but no listing, with their bar count and date span."""
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    listed = stocks.select("ticker").distinct()
    return per_ticker.join(listed, "ticker", "left_anti")


def companies_without_prices(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Listed tickers that have no bars, with their number of listings."""
    listings = stocks.groupBy("ticker").agg(F.count(F.lit(1)).alias("listings"))
    return listings.join(price_tickers(prices), "ticker", "left_anti")


def normalize_categories(stocks: DataFrame) -> DataFrame:
    """Sector and industry NULL, empty or ``'N/A'`` become ``'N/A'``."""
    return stocks.withColumns(
        {"sector": fill_missing_text("sector"), "industry": fill_missing_text("industry")}
    ).select(*STOCKS.fieldNames())


def clean_company_names(stocks: DataFrame) -> DataFrame:
    """Every comma in a name replaced by one space."""
    return stocks.withColumn("name", clean_name("name")).select(*STOCKS.fieldNames())


AUDIT_MEASURES = [
    "bars",
    "bars_without_company",
    "quotes",
    "companies",
    "companies_without_bars",
    "repeated_company_tickers",
    "repeated_company_tickers_with_bars",
]


def prepare_audit(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """What preparation keeps and drops, one row per measure.

    Both tables are reduced to one row per ticker first (map-side partial
    counts), so the outer join and the final aggregate see only tickers.
    """
    bars = prices.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    listings = stocks.groupBy("ticker").agg(F.count(F.lit(1)).alias("listings"))
    both = bars.join(listings, "ticker", "full_outer")
    has_bars = F.col("bars").isNotNull()
    repeated = F.col("listings") > 1
    totals = both.agg(
        F.coalesce(F.sum("bars"), F.lit(0)).alias("bars"),
        F.coalesce(F.sum(F.when(F.col("listings").isNull(), F.col("bars"))), F.lit(0)).alias("bars_without_company"),
        F.coalesce(F.sum("listings"), F.lit(0)).alias("companies"),
        F.coalesce(F.sum(F.when(~has_bars, F.col("listings"))), F.lit(0)).alias("companies_without_bars"),
        F.count(F.when(repeated, 1)).alias("repeated_company_tickers"),
        F.count(F.when(repeated & has_bars, 1)).alias("repeated_company_tickers_with_bars"),
    ).withColumn("quotes", F.col("bars") - F.col("bars_without_company"))
    return totals.select(*[F.col(m).cast("bigint").alias(m) for m in AUDIT_MEASURES]).unpivot(
        [], AUDIT_MEASURES, "measure", "row_count"
    )


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare
# them with the operators above.  QUOTES_SQL is the quotes table as a subquery.
def quotes_sql(bars: str = "stock_prices") -> str:
    """Quotes over ``bars`` (a table name or a parenthesised subquery with the price columns)."""
    return f"""
SELECT p.ticker, p.open, p.close, p.adj_close, p.low, p.high, p.volume, p.date, p.seq,
       coalesce(nullif(s.exchange, ''), 'N/A') AS exchange,
       coalesce(nullif(s.name, ''), 'N/A') AS name,
       coalesce(nullif(s.sector, ''), 'N/A') AS sector,
       coalesce(nullif(s.industry, ''), 'N/A') AS industry
FROM {bars} p
JOIN stocks s ON s.ticker = p.ticker
"""


QUOTES_SQL = quotes_sql()

# Bars resolved to the latest version of each (ticker, date).
LATEST_BARS_SQL = """(
  SELECT * FROM stock_prices
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, seq DESC) = 1
)"""

# Bars that arrived before midnight of their date plus three days.
ON_TIME_BARS_SQL = """(
  SELECT * FROM stock_prices WHERE loaded_at < CAST(date + INTERVAL 3 DAY AS TIMESTAMP)
)"""

PREPARE_QUOTES_SQL = f"""
SELECT ticker, open, close, adj_close, low, high, volume, date, exchange, name, sector, industry
FROM ({QUOTES_SQL}) q
"""

LISTED_COMPANIES_WITH_PRICES_SQL = """
SELECT * FROM stocks s WHERE EXISTS (SELECT 1 FROM stock_prices p WHERE p.ticker = s.ticker)
"""

DUPLICATE_COMPANY_TICKERS_SQL = """
SELECT ticker, count(*) AS listings,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stocks d WHERE d.ticker = s.ticker)) AS distinct_listings,
       ticker IN (SELECT ticker FROM stock_prices) AS has_prices
FROM stocks s
GROUP BY ticker
HAVING count(*) > 1
"""

UNMATCHED_PRICE_TICKERS_SQL = """
SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
FROM stock_prices
WHERE ticker NOT IN (SELECT ticker FROM stocks)
GROUP BY ticker
"""

COMPANIES_WITHOUT_PRICES_SQL = """
SELECT ticker, count(*) AS listings
FROM stocks
WHERE ticker NOT IN (SELECT ticker FROM stock_prices)
GROUP BY ticker
"""

NORMALIZE_CATEGORIES_SQL = """
SELECT ticker, exchange, name,
       CASE WHEN sector IS NULL OR sector IN ('', 'N/A') THEN 'N/A' ELSE sector END AS sector,
       CASE WHEN industry IS NULL OR industry IN ('', 'N/A') THEN 'N/A' ELSE industry END AS industry
FROM stocks
"""

CLEAN_COMPANY_NAMES_SQL = """
SELECT ticker, exchange, replace(name, ',', ' ') AS name, sector, industry FROM stocks
"""

PREPARE_AUDIT_SQL = """
WITH c AS (SELECT ticker, count(*) AS n FROM stocks GROUP BY ticker),
     b AS (SELECT ticker, count(*) AS n FROM stock_prices GROUP BY ticker)
SELECT 'bars' AS measure, (SELECT count(*) FROM stock_prices) AS row_count
UNION ALL SELECT 'bars_without_company', (SELECT count(*) FROM stock_prices WHERE ticker NOT IN (SELECT ticker FROM stocks))
UNION ALL SELECT 'quotes', (SELECT count(*) FROM stock_prices WHERE ticker IN (SELECT ticker FROM stocks))
UNION ALL SELECT 'companies', (SELECT count(*) FROM stocks)
UNION ALL SELECT 'companies_without_bars', (SELECT count(*) FROM stocks WHERE ticker NOT IN (SELECT ticker FROM stock_prices))
UNION ALL SELECT 'repeated_company_tickers', (SELECT count(*) FROM c WHERE n > 1)
UNION ALL SELECT 'repeated_company_tickers_with_bars', (SELECT count(*) FROM c JOIN b USING (ticker) WHERE c.n > 1)
"""
