"""Small document tables for the text tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, source: str | None = "a", extra: str = "") -> DataFrame:
    """Documents numbered from 0; ``extra`` names columns that clash with an operator's own."""
    rows = [(i, t, None, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, SCHEMA)
    for name in extra.split():
        frame = frame.selectExpr("*", f"'x' AS {name}")
    return frame


# Texts made up for the tests: nothing, white space, ties, odd characters and a very long word.
ODD = [None, "", " \n\t ", "one", "one", "a  b \n c", "ÄÖ ß 日本語   x́", "w" * 30_000, "the cat sat on the mat. " * 400]
