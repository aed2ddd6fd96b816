"""Toxicity scores from character n-grams.

Character n-grams find an insult inside longer or misspelt words.  Their
indicators are scaled by naive Bayes log-count ratios before a linear model is
fitted on labelled texts (see ``naive_bayes_margin``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.common import read_table, remainder
from stockyard.llm.naive_bayes_margin import SAMPLE_PER_CLASS, MarginModel, fit, gram_buckets, score_column, training_rows

ORDERS = (4, 5)
HELD_OUT_MODULUS = 5
TOXIC_FROM = 0.5


def character_grams(text: str) -> np.ndarray:
    """Buckets of the lower-cased text's character n-grams, word edges marked by spaces."""
    folded = " ".join(["", *text.lower().split(), ""])
    return gram_buckets(np.frombuffer(folded.encode("utf-32-le", "replace"), np.uint32), ORDERS)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> MarginModel:
    """Fit on at most ``per_class`` toxic and as many other labelled documents.

    Documents whose id hashes to the held-out fifth never enter the fit.
    """
    usable = remainder(F.col("doc_id"), HELD_OUT_MODULUS) != 0
    return fit(*training_rows(docs, labels, "toxic", usable, per_class), character_grams)


def score_toxicity(docs: DataFrame, model: MarginModel) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    Null and empty texts are scored as texts without n-grams; repeated rows
    give repeated results; other columns of ``docs`` are ignored.
    """
    return docs.select(
        "doc_id",
        (remainder(F.col("doc_id"), HELD_OUT_MODULUS) == 0).alias("held_out"),
        score_column(model, character_grams, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents not predicted toxic, with all their columns."""
    model = fit_toxicity(docs, labels)
    return docs.filter(score_column(model, character_grams, docs["text"]) < TOXIC_FROM)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
