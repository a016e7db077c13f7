"""Brute-force Lloyd k-means and silhouette in NumPy, used to check the Spark jobs."""

from __future__ import annotations

import numpy as np

TIE_RTOL = 1e-12


def _nearest(d2):
    """Lowest index among squared distances tied (within TIE_RTOL) with the minimum."""
    return (d2 <= d2.min(1, keepdims=True) * (1 + TIE_RTOL)).argmax(1)


def lloyd(X: np.ndarray, init: dict[int, np.ndarray], max_iter: int, tol: float = 1e-9):
    """Return (history, final centers, converged). history[i] maps cluster -> (n, mean_dist, sse)."""
    centers = {c: np.asarray(v, dtype=float) for c, v in init.items()}
    history = []
    converged = False
    for it in range(1, max_iter + 1):
        ids = sorted(centers)
        C = np.array([centers[c] for c in ids])
        d2 = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        j = _nearest(d2)
        dist = np.sqrt(d2[np.arange(len(X)), j])
        stats, new = {}, {}
        for idx, c in enumerate(ids):
            m = j == idx
            if m.any():
                new[c] = X[m].mean(0)
                stats[c] = (int(m.sum()), float(dist[m].mean()), float((dist[m] ** 2).sum()))
        history.append(stats)
        converged = it >= 2 and all(np.max(np.abs(new[c] - centers[c])) <= tol for c in new if c in centers)
        centers = new
        if converged:
            break
    return history, centers, converged


def assign(X: np.ndarray, centers: dict[int, np.ndarray]):
    ids = sorted(centers)
    C = np.array([centers[c] for c in ids])
    d2 = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
    j = _nearest(d2)
    return np.array(ids)[j], np.sqrt(d2[np.arange(len(X)), j])


def silhouette(X: np.ndarray, labels: np.ndarray) -> float:
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    s = np.zeros(len(X))
    uniq = np.unique(labels)
    for i in range(len(X)):
        own = labels == labels[i]
        n_own = own.sum()
        if n_own <= 1:
            continue
        a = D[i, own].sum() / (n_own - 1)
        b = min(D[i, labels == c].mean() for c in uniq if c != labels[i])
        if max(a, b) > 0:
            s[i] = (b - a) / max(a, b)
    return float(s.mean())
