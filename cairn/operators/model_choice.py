"""Choosing encoding and regularisation of a logistic model by cross-validation.

Rows enter only as counts of distinct feature rows, so their number doesn't matter. Every
candidate and fold is fitted in a task of its own on a copy of these counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ENCODINGS = ("codes", "indicators")


def design_matrix(rows: pd.DataFrame, features: Sequence[str], encoding: str) -> tuple[list[str], np.ndarray]:
    """Names and columns of the model's inputs: the codes themselves, or 0/1 for each value of each."""
    if encoding == "codes":
        return list(features), rows[list(features)].to_numpy(float)
    pairs = [(f, v) for f in features for v in sorted(rows[f].unique())]
    return [f"{f}={v}" for f, v in pairs], np.column_stack([(rows[f] == v).to_numpy(float) for f, v in pairs])


def fit_ridge_logistic(x: np.ndarray, n: np.ndarray, ones: np.ndarray, penalty: float, max_iter: int = 100) -> np.ndarray:
    """Intercept and coefficients of least mean log loss + ``penalty`` / 2 * their squares.

    Row i stands for ``n[i]`` rows, ``ones[i]`` of them labelled 1. The penalty applies to inputs
    scaled to sample standard deviation 1, and not to the intercept. Constant inputs get 0.
    """
    there = n > 0
    x, n, ones = x[there], n[there], ones[there]
    total = n.sum()
    varies = (x != x[0]).any(axis=0)
    mean = n @ x[:, varies] / total
    spread = np.sqrt(n @ (x[:, varies] - mean) ** 2 / (total - 1))
    z = np.column_stack([np.ones(len(x)), (x[:, varies] - mean) / spread])
    ridge = np.full(z.shape[1], penalty)
    ridge[0] = 0.0

    def loss(w: np.ndarray) -> float:
        s = z @ w
        return (n @ np.logaddexp(0, s) - ones @ s) / total + ridge @ w ** 2 / 2

    w = np.zeros(z.shape[1])
    for _ in range(max_iter):
        p = 1 / (1 + np.exp(-z @ w))
        gradient = z.T @ (n * p - ones) / total + ridge * w
        step = np.linalg.solve((z * (n * p * (1 - p))[:, None]).T @ z / total + np.diag(ridge), gradient)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-12:  # too far: go half the way
            step = step / 2
        w = w - step
        if np.abs(step).max() <= 1e-12:
            break
    out = np.zeros(1 + x.shape[1])
    out[1:][varies] = w[1:] / spread
    out[0] = w[0] - out[1:][varies] @ mean
    return out


def count_rows(rows: DataFrame, features: Sequence[str], label: str, fold: Column) -> DataFrame:
    """Distinct feature rows of each ``fold`` with their number ``n`` and that of label 1, ``ones``."""
    return rows.groupBy(*features, fold.cast("int").alias("fold")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("bigint").alias("ones"))


def cross_validate(counted: DataFrame, features: Sequence[str], penalties: Sequence[float]) -> DataFrame:
    """encoding, penalty, n, log_loss, accuracy and chosen for every candidate.

    Each fold is predicted by the model of the others. The lowest loss is chosen, of
    equal ones the first encoding and the lowest penalty. There are no rows if some fold's
    training rows lack a label.
    """
    schema = "encoding string, penalty double, n bigint, log_loss double, accuracy double, chosen boolean"
    sizes = {r.fold: (r.n, r.ones) for r in counted.groupBy("fold").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).collect()}
    total, ones = (sum(s[i] for s in sizes.values()) for i in (0, 1))
    if not all(0 < ones - o < total - n for n, o in [*sizes.values(), (0, 0)]):
        return counted.sparkSession.createDataFrame([], schema)

    def score(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        encoding, penalty, fold = key
        _, x = design_matrix(rows, features, encoding)
        out = (rows["fold"] == fold).to_numpy()
        n, ones = rows["n"].to_numpy(float), rows["ones"].to_numpy(float)
        w = fit_ridge_logistic(x, np.where(out, 0, n), np.where(out, 0, ones), penalty)
        s, n, ones = w[0] + x[out] @ w[1:], n[out], ones[out]
        loss = ones @ np.logaddexp(0, -s) + (n - ones) @ np.logaddexp(0, s)
        return pd.DataFrame({"encoding": [encoding], "penalty": [penalty], "n": [int(n.sum())], "loss": [loss],
                             "hits": [np.where(s > 0, ones, n - ones).sum()]})

    trials = F.array(*[F.struct(F.lit(e).alias("encoding"), F.lit(float(p)).alias("penalty"), F.lit(f).alias("held_out"))
                       for e in ENCODINGS for p in penalties for f in sizes])
    scored = counted.select("*", F.inline(trials)).groupBy("encoding", "penalty", "held_out").applyInPandas(
        score, "encoding string, penalty double, n bigint, loss double, hits double")
    # One row for each candidate.
    order = Window.orderBy("log_loss", "encoding", "penalty")
    return scored.groupBy("encoding", "penalty").agg(
        F.sum("n").alias("n"), (F.sum("loss") / F.sum("n")).alias("log_loss"), (F.sum("hits") / F.sum("n")).alias("accuracy"),
    ).withColumn("chosen", F.row_number().over(order) == 1)


def fit_candidate(counted: DataFrame, features: Sequence[str], encoding: str, penalty: float) -> DataFrame:
    """The model of one candidate on all rows: term ('intercept' or an input) and value."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        names, x = design_matrix(rows, features, encoding)
        w = fit_ridge_logistic(x, rows["n"].to_numpy(float), rows["ones"].to_numpy(float), penalty)
        return pd.DataFrame({"term": ["intercept", *names], "value": w})

    return counted.groupBy().applyInPandas(fit, "term string, value double")
