"""Distribution summaries per group: distinct tickers, median gain, volume quartiles.

Quantiles use mergeable sketches so a hot group never gathers its values in
one task: each map task builds a partial sketch, and sketches merge across
the shuffle.  The median gain per industry-year is sketched per
``(ticker, year)`` first (one KLL sketch each), joined to the companies at
that reduced size, then merged per industry-year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import daily_gain, normalize_category, year_of
from stockyard.operators.industry import INDUSTRY_KEYS, industry_partials
from stockyard.operators.prepare import enrich

# KLL sketch size: normalized rank error well under 1% at this k.
KLL_K = 2000
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def distinct_tickers_per_industry_year(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Distinct tickers traded per sector, industry and year.

    The bars are already reduced to one row per ticker-year for the industry
    reports, so counting those rows gives the exact number at no extra cost;
    an exact count is always an acceptable estimate.
    """
    partials = industry_partials(prices, stocks)
    return partials.groupBy(*INDUSTRY_KEYS).agg(F.count(F.lit(1)).alias("tickers"))


def median_daily_gain_per_industry_year(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Approximate median single-day gain per sector, industry and year (NULL without gains)."""
    sketches = prices.groupBy("ticker", year_of("date").alias("year")).agg(
        F.kll_sketch_agg_double(daily_gain(), F.lit(KLL_K)).alias("sketch")
    )
    tagged = enrich(sketches, stocks, witness="year", columns=["sector", "industry"]).withColumns(
        {"sector": normalize_category("sector"), "industry": normalize_category("industry")}
    )
    merged = tagged.groupBy(*INDUSTRY_KEYS).agg(F.kll_merge_agg_double("sketch", F.lit(KLL_K)).alias("sketch"))
    n = F.kll_sketch_get_n_double("sketch")
    median = F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    return merged.select(*INDUSTRY_KEYS, median.alias("median_gain"))


def monthly_gain_sketches(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per sector, industry and month: a sketch of the daily gains, and how many there are."""
    sketches = prices.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.kll_sketch_agg_double(daily_gain(), F.lit(KLL_K)).alias("sketch"), F.count(daily_gain()).alias("gain_count")
    )
    tagged = enrich(sketches, stocks, witness="month", columns=["sector", "industry"]).withColumns(
        {"sector": normalize_category("sector"), "industry": normalize_category("industry")}
    )
    return merged_sketches(tagged)


def merged_sketches(summaries: DataFrame) -> DataFrame:
    """One summary per sector, industry and month."""
    return summaries.groupBy("sector", "industry", "month").agg(
        F.kll_merge_agg_double("sketch", F.lit(KLL_K)).alias("sketch"), F.sum("gain_count").alias("gain_count")
    )


def trailing_gain_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The spread of each industry's daily gains over every month with bars and those before it, ``months`` in all.

    It needs only ``monthly_gain_sketches``, of which there may be several for a month.
    """
    covered = F.expr(f"sequence(month, CAST(add_months(month, {months - 1}) AS DATE), INTERVAL 1 MONTH)")
    spread = summaries.select("sector", "industry", F.explode(covered).alias("month"), F.col("month").alias("source"), "sketch", "gain_count")
    merged = spread.groupBy("sector", "industry", "month").agg(
        F.kll_merge_agg_double("sketch", F.lit(KLL_K)).alias("sketch"),
        F.sum("gain_count").alias("gain_count"),
        F.max("source").alias("latest"),
    )
    quantiles = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(share)) for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))}
    return merged.where(F.col("latest") == F.col("month")).select(
        "sector", "industry", "month", "gain_count", *[F.when(F.col("gain_count") > 0, value).alias(name) for name, value in quantiles.items()]
    )


def volume_quartiles_per_ticker_year(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Approximate quartiles of daily volume per ticker and year (NULL without volumes)."""
    quartiles = F.percentile_approx("volume", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    per_ticker_year = prices.groupBy("ticker", year_of("date").alias("year")).agg(quartiles.alias("q"))
    validated = enrich(per_ticker_year, stocks, witness="year", columns=[])
    return validated.select("ticker", "year", *[F.col("q")[i].alias(f"q{i + 1}") for i in range(3)])
