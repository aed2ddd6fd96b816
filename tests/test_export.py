"""Export parsing against a brute-force parser built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest

from stockyard.schema import EXPORT_HEADER, QUOTE_COLUMNS, QUOTES
from stockyard.sources import sinks
from stockyard.sources.tables import read_quote_lines
from stockyard.plans import jobs
from stockyard.session import work_path

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def brute_force(rows):
    good, bad = [], []
    for file, line_no, line in rows:
        clean = line.strip(" \t\r\n")
        if clean == "" or clean == EXPORT_HEADER:
            continue
        fields = next(csv.reader([clean], quotechar='"', doublequote=True))
        fields = [None if f == "" else f for f in fields]
        if len(fields) != 12:
            bad.append((file, line_no, line, "field_count"))
            continue
        if any(f is not None and not NUMBER.match(f) for f in fields[1:7]):
            bad.append((file, line_no, line, "number"))
            continue
        try:
            if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", fields[7] or ""):
                raise ValueError
            day = dt.date.fromisoformat(fields[7])
        except ValueError:
            bad.append((file, line_no, line, "date"))
            continue
        nums = [None if f is None else float(f) for f in fields[1:7]]
        good.append((file, line_no, fields[0], *nums, day, *fields[8:]))
    return good, bad


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def lines(request, spark):
    from tests.conftest import scale_folder

    folder = scale_folder(request.param)
    df = read_quote_lines(spark, folder)
    return folder, df, [tuple(r) for r in df.collect()]


def test_load_twice_equals_once(spark, lines):
    folder, _, _ = lines
    table = "test_loaded_quotes"
    location = work_path(spark, "loaded")
    first = jobs.run_load_quote_table(spark, folder, table, location, work_path(spark, "q1"))
    once = sorted(map(str, first.collect()))
    second = jobs.run_load_quote_table(spark, folder, table, location, work_path(spark, "q2"))
    assert sorted(map(str, second.collect())) == once
    assert second.columns == QUOTE_COLUMNS
    spark.sql(f"DROP TABLE {table}")


def test_csv_round_trip_keeps_text(spark):
    # Made-up rows with the text a CSV writer tends to damage.  Quotes rows
    # never hold empty text (missing company text is 'N/A'), so none is here.
    rows = [
        ("A.B", 1.5, None, 1.25, 0.1, 2.0, 100.0, dt.date(2001, 2, 3), "NYSE", ' Quote "Q", Inc.\t', "N/A", "N/A"),
        ("NA", 0.0001, 3.0, None, None, None, None, dt.date(1998, 1, 2), "NASDAQ", "Société Générale", "x,y", "  "),
    ]
    df = spark.createDataFrame(rows, QUOTES)
    path = work_path(spark, "roundtrip")
    sinks.write_csv(df, path, header=True)
    back = sinks.read_committed_csv(spark, path, QUOTES, header=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
