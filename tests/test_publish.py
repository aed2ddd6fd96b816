"""Reports are swapped in whole: a stop at any step leaves the old one or the new one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import jobs
from stockyard.session import work_path
from stockyard.sources import publish, sinks
from stockyard.sources.tables import read_quote_lines


class Stopped(Exception):
    """Stands for the loss of the process."""


def numbers(spark, path: str) -> list[int]:
    return sorted(r["id"] for r in sinks.read_committed_parquet(spark, path).collect())


@pytest.mark.parametrize("step", range(7))
def test_a_stop_leaves_one_whole_report(spark, monkeypatch, step):
    path = work_path(spark, "swapped")
    sinks.write_parquet(spark.range(5), path)
    done = []

    def stopping(action):
        # Stops before or after each of the three renames.
        def run(*args):
            if len(done) == step:
                raise Stopped
            done.append("before")
            action(*args)
            if len(done) == step:
                raise Stopped
            done.append("after")

        return run

    with monkeypatch.context() as patch:
        patch.setattr(publish, "rename", stopping(publish.rename))
        if step < 6:
            with pytest.raises(Stopped):
                sinks.write_parquet(spark.range(100, 107), path)
        else:
            sinks.write_parquet(spark.range(100, 107), path)
    # The new report counts from the first rename on.
    assert numbers(spark, path) == (list(range(5)) if step == 0 else list(range(100, 107)))
    sinks.write_parquet(spark.range(3), path)
    assert numbers(spark, path) == [0, 1, 2]


def test_a_failing_job_leaves_the_old_report(spark):
    path = work_path(spark, "failing")
    sinks.write_parquet(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        sinks.write_parquet(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id")), path)
    assert numbers(spark, path) == list(range(5))


def test_text_and_tab_separated_reports_read_back(spark):
    rows = [("A, Inc.", 1.5, None), ('quoted "name"', None, "tab\there"), ("B", -0.1, "ÄÖ")]
    report = spark.createDataFrame(rows, "name string, change double, note string")
    path = work_path(spark, "tsv")
    sinks.write_tsv(report, path)
    back = sinks.read_committed_csv(spark, path, report.schema, header=False, sep="\t")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)

    path = work_path(spark, "text")
    sinks.write_text_lines(report, path, "%s|%s", ["name", "change"])
    assert sorted(r.value for r in spark.read.text(path).collect()) == sorted(["A, Inc.|1.5", 'quoted "name"|null', "B|-0.1"])
    with pytest.raises(FileExistsError):
        sinks.write_text_lines(report, path, "%s", ["name"])


def test_export_jobs_read_the_lines_once(spark, sf001, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    lines = read_quote_lines(spark, sf001)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(jobs, "read_quote_lines", lambda *_: lines.mapInArrow(counted, lines.schema))
    output = work_path(spark, "once")
    jobs.run_ticker_year_arrival_and_range_from_export(spark, sf001, output, f"{output}/quarantine").count()
    assert read.value == lines.count()
    work = os.path.dirname(work_path(spark, "x")).removeprefix("file:")
    assert not [name for name in os.listdir(work) if name.startswith(("parsed-lines", "ticker-years"))]
