"""A linear text model over n-gram indicators scaled by naive Bayes log-count ratios.

Every document is a set of n-gram buckets.  A bucket's value is the log ratio of
its smoothed share among positive and among negative documents, so the hinge-loss
model that follows starts from the evidence naive Bayes would use.  Dual
coordinate descent fits that model; a logistic curve fitted on documents it has
not seen turns its margins into scores between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 20
SAMPLE_PER_CLASS = 1500
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

Features = Callable[[str], np.ndarray]


def gram_buckets(symbols: np.ndarray, orders: Sequence[int]) -> np.ndarray:
    """The bucket of every n-gram of ``symbols`` for each n in ``orders``, with repeats."""
    mixed = (symbols.astype(np.uint64) + np.uint64(1)) * _MIX
    found, rolling = [], mixed
    for n in range(1, max(orders) + 1):
        if n > 1:
            if len(symbols) < n:
                break
            rolling = rolling[:-1] * _STEP + mixed[n - 1 :]
        if n in orders:
            folded = (rolling ^ (rolling >> np.uint64(31))) * _MIX
            found.append((folded >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.empty(0, np.int32)


class Distinct:
    """Drops repeated buckets without sorting, through one reused table of positions."""

    def __init__(self) -> None:
        self.last = np.zeros(1 << BUCKET_BITS, np.int32)

    def __call__(self, buckets: np.ndarray) -> np.ndarray:
        order = np.arange(len(buckets), dtype=np.int32)
        self.last[buckets] = order
        return buckets[self.last[buckets] == order]


@dataclass(frozen=True)
class MarginModel:
    """``weights`` hold ratio times coefficient per bucket; ``slope`` and ``offset`` calibrate."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, buckets: np.ndarray) -> float:
        """The margin of a set of distinct buckets, scaled by the root of its size."""
        return float(self.weights[buckets].sum()) / max(1.0, len(buckets)) ** 0.5

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(buckets) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket, the log of its smoothed share of positive over that of negative indicators."""
    size = 1 << BUCKET_BITS
    shares = []
    for side in (True, False):
        chosen = [r for r, p in zip(rows, positive, strict=True) if p == side]
        counts = np.bincount(np.concatenate([np.empty(0, np.int32), *chosen]), minlength=size) + smoothing
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_hinge(rows: list[np.ndarray], positive: np.ndarray, ratios: np.ndarray, cost: float, passes: int) -> np.ndarray:
    """Coefficients of the squared-hinge linear model over the scaled indicators.

    Dual coordinate descent: each step solves one document's dual variable
    exactly and folds the change into the coefficients.
    """
    values = [ratios[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    target = np.where(positive, 1.0, -1.0)
    ridge = 1 / (2 * cost)
    curvature = [float(v @ v) + ridge for v in values]
    dual, weights = np.zeros(len(rows)), np.zeros(len(ratios))
    shuffle = np.random.default_rng(7)
    for _ in range(passes):
        for i in shuffle.permutation(len(rows)):
            gradient = target[i] * float(weights[rows[i]] @ values[i]) - 1 + ridge * dual[i]
            changed = max(0.0, dual[i] - gradient / curvature[i])
            if changed != dual[i]:
                weights[rows[i]] += (changed - dual[i]) * target[i] * values[i]
                dual[i] = changed
    return weights


def fit_logistic(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve over ``margins``, by damped Newton steps.

    Targets are drawn in from 0 and 1 by the class sizes, so that classes the
    margins separate fully still give finite curves.
    """
    n_pos, n_neg = int(positive.sum()), int((~positive).sum())
    target = np.where(positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    spread = float(margins.std()) or 1.0
    x = np.stack([margins / spread, np.ones(len(margins))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * beta), -2, 2)
    return float(beta[0] / spread), float(beta[1])


def fit(texts: list[str], labels: list[int], features: Features, cost: float = 1.0, passes: int = 12) -> MarginModel:
    """Fit the model; every fifth document is left to the calibration.

    Without documents of both classes there is nothing to separate: every text
    then scores the smoothed share of positive labels.
    """
    positive = np.array([bool(y) for y in labels], bool)
    if positive.sum() < 5 or (~positive).sum() < 5:
        share = (positive.sum() + 1) / (len(positive) + 2)
        return MarginModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, float(np.log(share / (1 - share))))
    distinct = Distinct()
    rows = [distinct(features(t)) for t in texts]
    held = np.zeros(len(rows), bool)
    for side in (True, False):
        held[np.flatnonzero(positive == side)[::5]] = True
    kept = np.flatnonzero(~held)
    fitted = [rows[i] for i in kept]
    ratios = log_count_ratios(fitted, positive[kept])
    weights = (ratios * fit_hinge(fitted, positive[kept], ratios, cost, passes)).astype(np.float32)
    raw = MarginModel(weights, 1.0, 0.0)
    margins = np.array([raw.margin(rows[i]) for i in np.flatnonzero(held)])
    return MarginModel(weights, *fit_logistic(margins, positive[held]))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> tuple[list, list]:
    """Texts and labels of at most ``per_class`` usable labelled documents of each class.

    The sample takes the lowest hashes of ``doc_id``, so it does not depend on
    the partitioning.  Its 2 * ``per_class`` ids bound what is broadcast and
    what reaches the driver.  Null ids and null labels are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(usable & F.col("doc_id").isNotNull())
    sample = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = part if sample is None else sample.unionByName(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")
    return rows["text"].to_pylist(), rows["label"].to_pylist()


def score_column(model: MarginModel, features: Features, text: Column) -> Column:
    """The model's score of a text column; null counts as empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        distinct = Distinct()
        return pd.Series([model.score(distinct(features(t))) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
