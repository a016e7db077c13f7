"""Mixtures of round normal distributions, fitted to many point sets at once.

Every component has a mean, one variance for all coordinates and a weight. A round of expectation
maximisation is one Spark job for all problems: tasks share out their cached points among the
components and add up the shares, and the driver gets k x d sums for each problem.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from cairn.operators.kmeans import Key, added, model_batches, spread

LEAST_VARIANCE = 1e-6
#: Components with less than this in shares vanish.
LEAST_SHARE = 1e-12


class Component(NamedTuple):
    weight: float
    variance: float
    mean: tuple[float, ...]


Mixture = dict[int, Component]


def _share_sums(X, w, weight, variance, mean):
    """Per component: summed shares, shifts from its mean and squared distances; then the log-likelihood."""
    import numpy as np
    away = [X - m for m in mean]
    squared = np.stack([np.einsum("ij,ij->i", a, a) for a in away])
    log = (np.log(weight) - 0.5 * X.shape[1] * np.log(2 * np.pi * variance))[:, None] - squared / (2 * variance)[:, None]
    most = log.max(0)
    share = np.exp(log - most)
    total = share.sum(0)
    share *= w / total
    sums = [np.concatenate([[s.sum()], s @ a, [s @ q]]) for s, a, q in zip(share, away, squared)]
    return np.concatenate([*sums, [((most + np.log(total)) * w).sum()]])


def _next(old: Mixture, sums) -> Mixture:
    rows = dict(zip(sorted(old), sums[:-1].reshape(len(old), -1).tolist()))
    points = sum(share for share, *_ in rows.values())
    new: Mixture = {}
    same: dict[Component, Component] = {}  # equal components stay equal, in whatever order Spark adds
    for c, (share, *shift, squared) in rows.items():
        if share >= LEAST_SHARE:
            shift = [s / share for s in shift]
            variance = (squared / share - sum(s * s for s in shift)) / len(shift)
            new[c] = same.setdefault(old[c], Component(
                share / points, max(variance, LEAST_VARIANCE), tuple(m + s for m, s in zip(old[c].mean, shift))))
    return new


def fit_mixtures(points: DataFrame, starts: Mapping[Key, Mapping[int, list[float]]], rounds: Mapping[int, int],
                 group_col: str = "grp", x: str = "x", set_of: Mapping[int, int] | None = None,
                 ) -> tuple[dict[Key, Mixture], dict[Key, float]]:
    """Fit every problem of ``starts`` (``(group, run) -> {component: mean}``) in exactly ``rounds[group]`` rounds.

    Components start with variance 1 and equal weights. Vanished ones are left out; the others keep their
    numbers. Also returned is each mixture's log-likelihood, as the mean over the points. ``set_of`` names
    the value of ``group_col`` whose points a group uses.
    """
    fitted = {key: {c: Component(1 / len(means), 1.0, tuple(m)) for c, m in means.items()} for key, means in starts.items()}
    used = spread(points.select(group_col, x), group_col).persist()

    def sums_of(keys) -> dict:
        import numpy as np
        out: dict = {}
        for batch in model_batches({key: {c: part.mean for c, part in fitted[key].items()} for key in keys}):
            problems = {}
            for key in batch:
                parts = [fitted[key][c] for c in sorted(fitted[key])]
                problems[key] = tuple(np.array(column, dtype=float) for column in zip(*parts))
            out |= added(used, problems, _share_sums, group_col, x, set_of, None)
        return out

    try:
        for done in range(max((rounds[group] for group, _ in fitted), default=0)):
            for key, sums in sums_of([key for key in fitted if rounds[key[0]] > done]).items():
                fitted[key] = _next(fitted[key], sums)
        # Shares add up to the number of points.
        likelihood = {key: float(sums[-1] / sums[:-1].reshape(len(fitted[key]), -1)[:, 0].sum())
                      for key, sums in sums_of(fitted).items()}
    finally:
        used.unpersist()
    return fitted, likelihood
