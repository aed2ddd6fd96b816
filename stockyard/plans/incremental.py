"""Rerunnable batch jobs that apply only what arrived since their last run.

Each target is a folder with two parts:

* ``data/run=<n>/``: the rows one run produced, written through the commit
  protocol (a stopped run leaves no visible rows there);
* ``commits/run=<n>/``: a one-row record written after the data, naming the
  highest ``seq`` the run applied;
* ``base/upto=<n>/`` with ``compactions/upto=<n>/``: an optional compacted
  snapshot of everything up to run ``n``; readers then take the latest
  snapshot plus the runs after it, so reads stop growing with the number of
  runs.  Older run folders are left in place but no longer read.

Only runs with a commit record count.  A run stopped before its record is
simply done again; a run repeated after its record finds nothing new.  Runs
are numbered by the highest ``seq`` they applied, so a replay
writes the same folder.  Keyed tables resolve to the row of the highest
committed run per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import year_of
from stockyard.operators import approx, ticker_year
from stockyard.operators.cleaning import PRICE_COLUMNS
from stockyard.operators.prepare import quotes_from
from stockyard.schema import QUOTE_COLUMNS, TICKER_YEAR_REPORT
from stockyard.sources.publish import path_exists
from stockyard.sources.sinks import COMMIT_OPTIONS

RUN = "run"


def _data(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def committed_runs(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed runs (one small record each)."""
    if not path_exists(spark, _commits(root)):
        return []
    records = spark.read.schema(f"applied long, {RUN} long").json(_commits(root))
    return sorted(r[RUN] for r in records.where("applied IS NOT NULL").select(RUN).collect())


def last_applied(spark: SparkSession, root: str) -> int:
    runs = committed_runs(spark, root)
    return runs[-1] if runs else -1


def _write_run(df: DataFrame, root: str, run: int) -> None:
    df.write.mode("overwrite").options(**COMMIT_OPTIONS).parquet(f"{_data(root)}/{RUN}={run}")


def _commit(spark: SparkSession, root: str, run: int, previous: int) -> None:
    record = spark.createDataFrame([(previous, run)], "previous long, applied long")
    record.coalesce(1).write.mode("overwrite").options(**COMMIT_OPTIONS).json(f"{_commits(root)}/{RUN}={run}")


def _latest_compaction(spark: SparkSession, root: str) -> int | None:
    path = f"{root.rstrip('/')}/compactions"
    if not path_exists(spark, path):
        return None
    marks = [r["upto"] for r in spark.read.schema("upto long").json(path).select("upto").collect()]
    return max(marks) if marks else None


def read_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of the latest snapshot and the committed runs after it, with their ``run`` number.

    ``None`` before the first commit.  Snapshot rows carry the snapshot's run number.
    """
    runs = committed_runs(spark, root)
    if not runs:
        return None
    upto = _latest_compaction(spark, root)
    later = [r for r in runs if upto is None or r > upto]
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{root.rstrip('/')}/base/upto={upto}").withColumn(RUN, F.lit(upto)))
    if later:
        parts.append(spark.read.parquet(_data(root)).where(F.col(RUN).isin(later)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def compact(spark: SparkSession, root: str, resolve=None) -> int | None:
    """Write everything committed so far as one snapshot; return the run it reaches.

    ``resolve`` maps the rows (with ``run``) to the rows to keep, for keyed
    tables their latest version per key; by default every row is kept.
    """
    runs = committed_runs(spark, root)
    if not runs:
        return None
    upto = runs[-1]
    if upto == _latest_compaction(spark, root):
        return upto  # nothing new: the snapshot in use stays as it is
    rows = read_runs(spark, root)
    kept = (resolve(rows) if resolve else rows).drop(RUN)
    kept.write.mode("overwrite").options(**COMMIT_OPTIONS).parquet(f"{root.rstrip('/')}/base/upto={upto}")
    record = spark.createDataFrame([(upto,)], "upto long")
    record.coalesce(1).write.mode("overwrite").options(**COMMIT_OPTIONS).json(f"{root.rstrip('/')}/compactions/upto={upto}")
    return upto


def _new_bars(prices: DataFrame, after: int, upto: int | None) -> tuple[DataFrame, int | None]:
    new = prices.where(F.col("seq") > after)
    if upto is not None:
        new = new.where(F.col("seq") <= upto)
    high = new.agg(F.max("seq")).first()[0]
    return new.where(F.col("seq") <= high) if high is not None else new, high


def incremental_prepare_quotes(
    spark: SparkSession, prices: DataFrame, stocks: DataFrame, root: str, upto_seq: int | None = None
) -> int | None:
    """Append the quotes of bars with ``seq`` above the last applied one; return the new mark.

    ``upto_seq`` bounds the run (bars above it wait for a later run).
    """
    after = last_applied(spark, root)
    new, high = _new_bars(prices, after, upto_seq)
    if high is None:
        return None
    _write_run(quotes_from(new, stocks), root, high)
    _commit(spark, root, high, after)
    return high


def read_incremental_quotes(spark: SparkSession, root: str) -> DataFrame:
    rows = read_runs(spark, root)
    if rows is None:
        raise FileNotFoundError(f"{root} has no committed run")
    return rows.select(*QUOTE_COLUMNS)


def _in_years(years: list[int]):
    """Date-range predicate for whole calendar years (pushed into the Parquet scan)."""
    import datetime as dt

    condition = F.lit(False)
    for y in years:
        condition = condition | (
            (F.col("date") >= F.lit(dt.date(y, 1, 1))) & (F.col("date") < F.lit(dt.date(y + 1, 1, 1)))
        )
    return condition


def incremental_ticker_year_stats(
    spark: SparkSession, prices: DataFrame, stocks: DataFrame, root: str, upto_seq: int | None = None
) -> int | None:
    """Recompute the report rows of the ticker-years touched by bars newer than the last run.

    Only the calendar years holding touched ticker-years are read again (a
    date-range filter on the scan), and of those only the bars of touched
    ticker-years are aggregated; late bars are included.  Untouched rows
    stay as earlier runs left them.
    """
    after = last_applied(spark, root)
    new, high = _new_bars(prices, after, upto_seq)
    if high is None:
        return None
    touched = new.select("ticker", year_of("date").alias("year")).distinct()
    # Bounded by the calendar: a few years per run.
    years = sorted(r.year for r in touched.select("year").distinct().collect())
    bars = prices.where((F.col("seq") <= high) & _in_years(years))
    keys = touched.toDF("_ticker", "_year")
    again = bars.join(keys, (F.col("ticker") == F.col("_ticker")) & (year_of("date") == F.col("_year")), "left_semi")
    _write_run(ticker_year.ticker_year_stats(again, stocks), root, high)
    _commit(spark, root, high, after)
    return high


def incremental_gain_sketches(
    spark: SparkSession, prices: DataFrame, stocks: DataFrame, root: str, upto_seq: int | None = None
) -> int | None:
    """Summarise the daily gains of bars newer than the last run, per industry and month.

    Only the new bars are read.  A late bar adds a summary to its month.
    """
    after = last_applied(spark, root)
    new, high = _new_bars(prices, after, upto_seq)
    if high is None:
        return None
    _write_run(approx.monthly_gain_sketches(new, stocks), root, high)
    _commit(spark, root, high, after)
    return high


def read_trailing_gain_quantiles(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """The spread of gains over the trailing months, from the stored summaries alone."""
    rows = read_runs(spark, root)
    if rows is None:
        raise FileNotFoundError(f"{root} has no committed run")
    return approx.trailing_gain_quantiles(rows, months)


def compact_gain_sketches(spark: SparkSession, root: str) -> int | None:
    """Snapshot the stored summaries: one per industry and month."""
    return compact(spark, root, approx.merged_sketches)


def _latest_per_key(rows: DataFrame, keys: list[str], columns: list[str], version) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), version).alias("_row")).select("_row.*")


def _resolve_ticker_years(rows: DataFrame) -> DataFrame:
    return _latest_per_key(rows, ["ticker", "year"], TICKER_YEAR_REPORT.fieldNames(), F.col(RUN))


def read_incremental_ticker_year_stats(spark: SparkSession, root: str) -> DataFrame:
    rows = read_runs(spark, root)
    if rows is None:
        raise FileNotFoundError(f"{root} has no committed run")
    return _resolve_ticker_years(rows)


def compact_ticker_year_stats(spark: SparkSession, root: str) -> int | None:
    """Snapshot the incrementally refreshed report: one row per ticker-year."""
    return compact(spark, root, _resolve_ticker_years)


# Calendar units a batch of arriving bars can span, as date_trunc units.
BATCH_UNITS = ("day", "month", "year")


def arrival_batches(prices: DataFrame, unit: str = "day") -> list[tuple[int, int]]:
    """Batches present in the bars, in order: ``yyyymmdd`` of the unit's first day and the highest ``seq``.

    The list is bounded by the calendar span, not by the data size.
    """
    if unit not in BATCH_UNITS:
        raise ValueError(f"unit must be one of {BATCH_UNITS}")
    found = prices.groupBy(_batch_of(unit).alias("batch")).agg(F.max("seq").alias("high")).collect()
    return sorted((r.batch, r.high) for r in found)


def _batch_of(unit: str):
    return F.date_format(F.date_trunc(unit, "loaded_at"), "yyyyMMdd").cast("int")


def _batch_range(batch: int, unit: str):
    """``loaded_at`` bounds of one batch, as a range the Parquet scan can use to skip row groups."""
    import datetime as dt

    start = dt.date(batch // 10000, batch // 100 % 100, batch % 100)
    if unit == "day":
        end = start + dt.timedelta(days=1)
    elif unit == "month":
        end = start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
    else:
        end = start.replace(year=start.year + 1)
    # Both bounds are read in the session time zone, as the batch numbers are.
    low = F.to_timestamp(F.lit(start.isoformat()), "yyyy-MM-dd")
    high = F.to_timestamp(F.lit(end.isoformat()), "yyyy-MM-dd")
    return (F.col("loaded_at") >= low) & (F.col("loaded_at") < high)


def upsert_daily_prices(
    spark: SparkSession, prices: DataFrame, root: str, unit: str = "day", max_batches: int | None = None
) -> int:
    """Merge bars not yet applied into the curated table keyed by ``(ticker, date)``.

    Progress is the highest applied ``seq``, so bars that arrive later in a day,
    month or year already merged are merged by the next run.  Batches are applied
    in order; each keeps, per key, its version with the greatest
    ``(loaded_at, seq)``, and the table resolves a key to the greatest version
    over all applied batches, which is what replacing a stored row by a newer one
    yields.  Applying a batch twice writes the same rows to the same run folder.
    Returns the number of batches applied.
    """
    after = last_applied(spark, root)
    new = prices.where(F.col("seq") > after)
    pending = arrival_batches(new, unit)[:max_batches]
    for batch, high in pending:
        rows = new.where(_batch_range(batch, unit) & (F.col("seq") <= high))
        winners = _latest_per_key(rows, ["ticker", "date"], PRICE_COLUMNS, F.struct("loaded_at", "seq"))
        _write_run(winners, root, high)
        _commit(spark, root, high, after)
        after = high
    return len(pending)


def _resolve_prices(rows: DataFrame) -> DataFrame:
    return _latest_per_key(rows, ["ticker", "date"], PRICE_COLUMNS, F.struct("loaded_at", "seq"))


def read_curated_prices(spark: SparkSession, root: str) -> DataFrame:
    rows = read_runs(spark, root)
    if rows is None:
        raise FileNotFoundError(f"{root} has no committed batch")
    return _resolve_prices(rows)


def compact_curated_prices(spark: SparkSession, root: str) -> int | None:
    """Snapshot the curated table: one row per ``(ticker, date)``."""
    return compact(spark, root, _resolve_prices)
