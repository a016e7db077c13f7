"""Classifier scores as comparable probabilities, by isotonic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(name: str) -> Column:
    """The column is neither null nor infinite nor not a number."""
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf"))


def isotonic_curve(rows: DataFrame, score: str = "score", label: str = "label") -> tuple[list[float], list[float]]:
    """The non-decreasing step function of ``score`` nearest to the 0/1 ``label``, as the scores
    at which it may change and its values from there on.

    Equal scores are counted first. The curve has two entries for each pooled run of scores, so
    it stays small however many rows it was fitted to. Both lists are empty without rows.
    """
    counted = rows.where(finite(score) & F.col(label).isin(0, 1)).groupBy(F.col(score).alias("_score")).agg(
        F.avg(label).alias("_share"), F.count(F.lit(1)).cast("double").alias("_n")).persist()
    try:
        if counted.isEmpty():
            return [], []
        model = IsotonicRegression(featuresCol="_score", labelCol="_share", weightCol="_n").fit(counted)
        return model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
    finally:
        counted.unpersist()


def calibrated(curves: dict[str, tuple[list[float], list[float]]], model: str = "model", score: str = "score") -> Column:
    """The value of the row's model curve at the greatest curve score that isn't above the row's;
    below all of them, the first value."""
    steps = {name: (np.array(starts), np.array(values)) for name, (starts, values) in curves.items()}

    @F.pandas_udf("double")
    def look_up(models: pd.Series, scores: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=scores.index)
        for name, part in scores.groupby(models):
            starts, values = steps[name]
            out[part.index] = values[np.maximum(np.searchsorted(starts, part, side="right") - 1, 0)]
        return out

    return look_up(model, score)
