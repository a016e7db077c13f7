"""Binary logistic regression by Newton steps on counted feature rows.

Rows with equal features enter the likelihood only through their number and the number of ones
among them. They are counted once; each step then sums over distinct feature rows, so fitting
doesn't slow down as the table grows. The driver solves one small linear system per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Gain in log-likelihood, relative to its size, below which the fit ends.
TOLERANCE = 1e-10


def _score(features: Sequence[str], weights: Sequence[float]) -> Column:
    score = F.lit(float(weights[0]))
    for name, weight in zip(features, weights[1:]):
        score = score + F.lit(float(weight)) * F.col(name)
    return score


def _sums(counted: DataFrame, features: Sequence[str], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, its gradient and the information matrix at ``weights``, in one pass."""
    terms = [F.lit(1.0), *(F.col(f).cast("double") for f in features)]
    z, p, n, ones = (F.col(c) for c in ("_z", "_p", "n", "ones"))
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    rows = counted.withColumn("_z", _score(features, weights)).withColumn("_p", 1 / (1 + F.exp(-z)))
    row = rows.agg(
        F.sum(ones * z - n * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))),
        *[F.sum((ones - n * p) * t) for t in terms],
        *[F.sum(n * p * (1 - p) * terms[i] * terms[j]) for i, j in pairs]).first()
    size = len(terms)
    information = np.zeros((size, size))
    for (i, j), value in zip(pairs, row[1 + size:]):
        information[i, j] = information[j, i] = value
    return row[0], np.array(row[1:1 + size]), information


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, max_iter: int = 100) -> list[float] | None:
    """Intercept and one weight per feature of greatest likelihood; None without training rows.

    If all labels agree, the intercept is infinite with their sign. Features that say nothing new
    (constant or linearly dependent ones) share their weight. If the features separate the labels, no greatest likelihood exists;
    the weights then grow until the likelihood is close to one or the steps run out.
    """
    counted = train.groupBy(*features).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("ones")).persist()
    try:
        total, ones = counted.agg(F.sum("n"), F.sum("ones")).first()
        if not total:
            return None
        if ones in (0, total):
            return [np.inf if ones else -np.inf, *[0.0] * len(features)]
        weights = np.zeros(1 + len(features))
        value, gradient, information = _sums(counted, features, weights)
        for _ in range(max_iter):
            step = np.linalg.lstsq(information, gradient, rcond=1e-12)[0]
            new = _sums(counted, features, weights + step)
            while not new[0] >= value and np.abs(step).max() > 1e-12:  # too far: go half the way
                step = step / 2
                new = _sums(counted, features, weights + step)
            gain, weights = new[0] - value, weights + step
            value, gradient, information = new
            if not gain > TOLERANCE * (1 + abs(value)):
                break
        return weights.tolist()
    finally:
        counted.unpersist()


def probability(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Probability of label 1 under fitted ``weights``."""
    if np.isinf(weights[0]):
        return F.lit(float(weights[0] > 0))
    return 1 / (1 + F.exp(-_score(features, weights)))
