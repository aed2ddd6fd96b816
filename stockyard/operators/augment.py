"""Synthetic quotes for scale tests, reproducible from a seed.

Numeric columns are drawn from normal laws fitted to the source columns;
categorical tuples ``(ticker, date, exchange, name, sector, industry)`` are
resampled uniformly with replacement, a row's columns kept together.

Randomness comes from hashing ``(seed, purpose, row id)`` with ``xxhash64``
instead of ``rand``/``randn``, whose streams depend on the partitioning: the
same ``n``, ``seed`` and input give the same rows on any cluster layout.
Normal draws use the Box-Muller transform on two hashed uniforms.

Resampling gives each distinct tuple a range of positions as long as its number
of copies.  The ranges are laid out without a global sort: distinct tuples are
numbered inside hash buckets and offset by the counts of the buckets before them
(a table with one row per bucket).  A draw is a position.  Ranges and draws are
cut into blocks of positions and sorted there, and every draw takes the tuple
whose range began last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions import fill_missing_text
from stockyard.session import ensure_checkpoint_dir
from stockyard.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, QUOTE_COLUMNS

# Rows per hash bucket of the distinct tuples, per block of positions, and per
# generated partition.
ROWS_PER_BUCKET = 2_000_000
ROWS_PER_BLOCK = 200_000
ROWS_PER_PARTITION = 2_000_000
_MASK_52 = (1 << 52) - 1
# Significant digits kept of a fitted mean or deviation.
FIT_DIGITS = 10


def column_moments(quotes: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """One row per numeric column: non-NULL count, mean and sample standard deviation."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
        ]
    wide = quotes.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").alias("value_count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("stddev"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def hashed_uniform(seed: int, purpose: str, row_id: Column) -> Column:
    """A uniform draw in (0, 1) that depends only on ``seed``, ``purpose`` and ``row_id``."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), row_id)
    return ((h.bitwiseAND(F.lit(_MASK_52))).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def hashed_normal(seed: int, purpose: str, row_id: Column) -> Column:
    """A standard normal draw (Box-Muller) that depends only on its arguments."""
    u1 = hashed_uniform(seed, f"{purpose}:u1", row_id)
    u2 = hashed_uniform(seed, f"{purpose}:u2", row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def _row_ids(spark: SparkSession, n: int) -> DataFrame:
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION))
    return spark.range(0, n, 1, partitions)


def _significant(x: float, digits: int = FIT_DIGITS) -> float:
    return float(f"{x:.{digits - 1}e}")


class SourceFit:
    """Row count and fitted (mean, deviation) per numeric column of a source table."""

    def __init__(self, total: int, moments: dict[str, tuple[float | None, float | None]]):
        self.total = total
        self.moments = moments

    def normal(self, column: str) -> tuple[float, float]:
        mean, std = self.moments[column]
        if mean is None:
            raise ValueError(f"column {column} has no values to fit")
        return _significant(mean), _significant(std or 0.0)


def fit_source(quotes: DataFrame, columns=NUMERIC_COLUMNS) -> SourceFit:
    """Count the rows and fit every numeric column in one aggregate pass.

    The result is one row (a bounded collect).  Sums of doubles depend on
    the order partitions are combined in; the fit is rounded to FIT_DIGITS
    significant digits, so draws do not depend on the source partitioning.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std")]
    row = quotes.agg(*aggs).first()
    return SourceFit(row["__rows"], {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in columns})


def _fitted(fit: SourceFit, columns) -> dict[str, tuple[float, float]]:
    return {c: fit.normal(c) for c in columns}


def _normal_draws(fitted: dict[str, tuple[float, float]], seed: int) -> list[Column]:
    """One normal draw per fitted column, from the row's ``id``."""
    return [(F.lit(m) + F.lit(s) * hashed_normal(seed, f"num:{c}", F.col("id"))).alias(c) for c, (m, s) in fitted.items()]


def gaussian_columns(spark: SparkSession, fitted: dict[str, tuple[float, float]], n: int, seed: int) -> DataFrame:
    """``n`` rows (with ``id``) of independent normal draws, one column per fitted column."""
    return _row_ids(spark, n).select("id", *_normal_draws(fitted, seed))


def gaussian_numeric_draws(quotes: DataFrame, n: int, seed: int, fit: SourceFit | None = None) -> DataFrame:
    """``n`` rows of the six numeric columns, each normal with that column's mean and deviation."""
    if n < 1:
        raise ValueError("n must be at least 1")
    fit = fit or fit_source(quotes)
    return gaussian_columns(quotes.sparkSession, _fitted(fit, NUMERIC_COLUMNS), n, seed).select(*NUMERIC_COLUMNS)


def position_ranges(rows: DataFrame, columns: list[str], total: int) -> DataFrame:
    """One row per distinct tuple of ``columns``: ``start`` and ``copies`` of its range within ``0..total-1``.

    Copies are counted map-side first, so no step ever holds all copies of one
    tuple.  The ranges follow from the rows alone, however they are partitioned.
    """
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    # From the row count alone, so that any cluster numbers the rows alike.
    buckets = max(1, math.ceil(total / ROWS_PER_BUCKET))
    bucketed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    within = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    # The numbered tuples feed both the bucket totals and the ranges; a
    # reliable checkpoint computes the source, its shuffle and the numbering once.
    ensure_checkpoint_dir(rows.sparkSession)
    numbered = bucketed.withColumn("_before", F.coalesce(F.sum("copies").over(within), F.lit(0))).checkpoint(eager=True)
    sizes = numbered.groupBy("_bucket").agg(F.sum("copies").alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket (total / ROWS_PER_BUCKET rows), so one task is enough.
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, "_bucket").select(*columns, (F.col("_offset") + F.col("_before")).alias("start"), "copies")


def _draw_position(seed: int, total: int) -> Column:
    u = hashed_uniform(seed, "row", F.col("id"))
    return F.least(F.floor(u * F.lit(total)).cast("bigint"), F.lit(total - 1))


def bootstrap_categorical_rows(quotes: DataFrame, n: int, seed: int, total: int | None = None) -> DataFrame:
    """Exactly ``n`` categorical tuples drawn uniformly with replacement from the source rows."""
    return _bootstrap(quotes, n, seed, total).select(*CATEGORICAL_COLUMNS)


def _bootstrap(quotes: DataFrame, n: int, seed: int, total: int | None = None) -> DataFrame:
    """``n`` drawn tuples with the ``id`` of their draw, ``0..n-1``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    total = quotes.count() if total is None else total
    if total == 0:
        raise ValueError("cannot resample an empty table")
    width = max(1, total // math.ceil(max(total, n) / ROWS_PER_BLOCK))
    block_of = f"{{}} DIV {width}"
    # A range that reaches over several blocks begins anew in each of them.
    blocks = F.expr(f"sequence({block_of.format('start')}, {block_of.format('(start + copies - 1)')})")
    ranges = position_ranges(quotes, CATEGORICAL_COLUMNS, total).select(F.explode(blocks).alias("block"), "start", *CATEGORICAL_COLUMNS)
    begins = ranges.select(
        "block",
        F.greatest("start", F.col("block") * width).alias("position"),
        F.lit(None).cast("bigint").alias("id"),
        F.struct(*CATEGORICAL_COLUMNS).alias("tuple"),
    )
    draws = _row_ids(quotes.sparkSession, n).withColumn("position", _draw_position(seed, total))
    drawn = draws.select(F.expr(block_of.format("position")).alias("block"), "position", "id")
    # At the same position the range comes before its draws.
    upto = Window.partitionBy("block").orderBy("position", F.col("id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    held = begins.unionByName(drawn, allowMissingColumns=True).withColumn("tuple", F.last("tuple", ignorenulls=True).over(upto))
    return held.where("id IS NOT NULL").select("id", "tuple.*")


def synthesize_quotes(quotes: DataFrame, n: int, seed: int, fit: SourceFit | None = None) -> DataFrame:
    """``n`` synthetic quotes rows: resampled categorical tuples beside Gaussian numeric columns."""
    if n < 1:
        raise ValueError("n must be at least 1")
    fit = fit or fit_source(quotes)
    if fit.total == 0:
        raise ValueError("cannot resample an empty table")
    text = {c: fill_missing_text(c) for c in ("exchange", "name", "sector", "industry")}
    rows = _bootstrap(quotes, n, seed, fit.total).withColumns(text)
    return rows.select(*CATEGORICAL_COLUMNS, *_normal_draws(_fitted(fit, NUMERIC_COLUMNS), seed)).select(*QUOTE_COLUMNS)


def augment_quotes(quotes: DataFrame, n: int, seed: int, fit: SourceFit | None = None) -> DataFrame:
    """The source quotes, unchanged, followed by ``n`` synthetic rows."""
    return quotes.select(*QUOTE_COLUMNS).unionByName(synthesize_quotes(quotes, n, seed, fit))


# The same results stated independently as DuckDB SQL over the raw tables; the tests compare.
def _moments_sql() -> str:
    from stockyard.operators.prepare import QUOTES_SQL

    parts = [
        f"SELECT '{c}' AS \"column\", count({c}) AS value_count, avg({c}) AS mean, stddev_samp({c}) AS stddev "
        f"FROM ({QUOTES_SQL}) q"
        for c in NUMERIC_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


QUOTE_COLUMN_MOMENTS_SQL = _moments_sql()
