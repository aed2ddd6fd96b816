"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("stock_prices", "stocks", "quote_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    # A session without a checkpoint folder keeps job state in its warehouse.
    warehouse = tempfile.mkdtemp(prefix="stockyard-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("stockyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", warehouse)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_folder("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_folder("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return scale_folder("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_rows_equal(actual, expected, ordered: bool = False, rel: float = 1e-9) -> None:
    """Compare two lists of tuples as multisets (or sequences), doubles within ``rel``."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_close(x, y, rel) for x, y in zip(a, e)), f"row {i}: {a} != {e}"


def check_against_sql(df, folder: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    expected = duck(folder).execute(sql).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_rows_equal(actual, expected, ordered=ordered, rel=rel)
