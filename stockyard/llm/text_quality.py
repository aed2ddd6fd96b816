"""Quality scores from n-grams of words and of their shapes.

A word contributes its letters, its shape (runs of upper case, lower case,
digits and marks) and whether it repeats the word before it.  Shapes let the
model recognise shouting, symbol noise and table debris in words never seen in
training.  The model itself is described in ``naive_bayes_margin``.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.common import read_table, remainder
from stockyard.llm.naive_bayes_margin import SAMPLE_PER_CLASS, MarginModel, fit, gram_buckets, score_column, training_rows

HELD_OUT_MODULUS = 4
HELD_OUT_REMAINDER = 2
GOOD_FROM = 0.7
_SPACE, _UPPER, _LOWER, _DIGIT, _OTHER = range(5)


@cache
def character_classes() -> np.ndarray:
    """A class per code point below 65,536: white space, upper, lower, digit or the ASCII mark itself."""
    table = np.full(1 << 16, _OTHER, np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        if c.isspace():
            table[code] = _SPACE
        elif c.isalpha():
            table[code] = _UPPER if c.isupper() else _LOWER
        elif c.isdigit():
            table[code] = _DIGIT
        elif code < 128:
            table[code] = code + 5
    return table


@cache
def powers(base: int) -> np.ndarray:
    """``base`` to the powers 0 to 255, modulo 2**64."""
    return np.cumprod(np.concatenate([[1], np.full(255, base)]).astype(np.uint64), dtype=np.uint64)


def word_grams(text: str) -> np.ndarray:
    """Buckets of word n-grams (n = 1) and shape n-grams (n = 1 to 3) of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    classes = character_classes()[np.minimum(codes, 0xFFFF)]
    inside = np.concatenate([[False], classes != _SPACE])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(starts):
        return np.empty(0, np.int32)
    where = np.flatnonzero(inside[1:])
    codes, classes = codes[where].astype(np.uint64), classes[where]
    starts = np.searchsorted(where, starts)
    begins = np.zeros(len(where), bool)
    begins[starts] = True
    place = np.arange(len(where)) - np.repeat(starts, np.diff(np.append(starts, len(where))))
    words = np.add.reduceat((codes + np.uint64(1)) * powers(0x100000001B3)[place & 255], starts)
    # A run of one class counts once in a shape: its other characters add nothing.
    turns = begins | np.concatenate([[True], classes[1:] != classes[:-1]])
    turn = np.cumsum(turns) - 1
    nth = turn - np.repeat(turn[starts], np.diff(np.append(starts, len(where))))
    shapes = np.add.reduceat(turns * (classes.astype(np.uint64) + np.uint64(1)) * powers(1_000_003)[nth & 255], starts)
    again = np.concatenate([[False], words[1:] == words[:-1]])
    shapes = shapes * np.uint64(2) + again.astype(np.uint64)
    return np.concatenate([gram_buckets(words, (1,)), gram_buckets(shapes, (1, 2, 3))])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> MarginModel:
    """Fit on at most ``per_class`` good and as many bad labelled documents.

    Documents whose id hashes to the held-out quarter never enter the fit.
    """
    usable = remainder(F.col("doc_id"), HELD_OUT_MODULUS) != HELD_OUT_REMAINDER
    return fit(*training_rows(docs, labels, "quality", usable, per_class), word_grams)


def score_quality(docs: DataFrame, model: MarginModel) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    Null and empty texts are scored as texts without words; repeated rows give
    repeated results; other columns of ``docs`` are ignored.
    """
    return docs.select(
        "doc_id",
        (remainder(F.col("doc_id"), HELD_OUT_MODULUS) == HELD_OUT_REMAINDER).alias("held_out"),
        score_column(model, word_grams, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
