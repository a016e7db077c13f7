"""An R-tree packed by sort-tile-recursion, searched for the highest inner products.

A leaf holds vectors that are close in a few coordinates, and the least and greatest value of
every coordinate. Those intervals bound the inner product of a query with all vectors of the leaf.
"""

from __future__ import annotations

import numpy as np

LEAF = 512
#: Coordinates to sort and tile by, after the label.
TILED = 2
_LEAST = np.iinfo(np.int64).min


def _tiles(rows: np.ndarray, keys: list[np.ndarray]) -> list[np.ndarray]:
    """Sort by the first key, cut into slabs, and go on with the next key in each slab."""
    if len(rows) <= LEAF or not keys:
        return [rows]
    pages = -(-len(rows) // LEAF)
    slabs = int(np.ceil(pages ** (1 / len(keys))))
    size = -(-pages // slabs) * LEAF
    rows = rows[np.argsort(keys[0][rows], kind="stable")]
    return [tile for i in range(0, len(rows), size) for tile in _tiles(rows[i:i + size], keys[1:])]


class PackedTree:
    """Rows of one width: ids, labels and integer vectors whose inner products fit 64 bits."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        widest = vectors.var(0).argsort()[::-1][:TILED] if len(vectors) else []
        self.leaves = _tiles(np.arange(len(ids)), [labels, *(vectors[:, d] for d in widest)])
        self.ids, self.labels, self.top = ids, labels, int(np.abs(vectors).max(initial=0))
        self.vectors = [vectors[rows] for rows in self.leaves]
        self.low = np.array([v.min(0) for v in self.vectors])
        self.high = np.array([v.max(0) for v in self.vectors])
        ends = [(labels[rows].min(), labels[rows].max()) for rows in self.leaves]
        self.first_label, self.last_label = np.array(ends).T

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, least: np.ndarray, most: np.ndarray,
               k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every query and each of its score windows, the k rows with the highest scores
        in it; on equal scores, those with the smaller ids. Only rows with the query's label are found, or only
        others, and never a row with the query's id.

        ``least`` and ``most`` hold one column per window. All queries advance together, each to
        its most promising leaf first. A query ends at a leaf whose best possible score lies
        below what every window still asks for, and passes over leaves above all windows.
        Returns arrays: query number, window number, score, row id.
        """
        exact = self.vectors[0].shape[1] * self.top * int(np.abs(vectors).max(initial=0)) < 1 << 53
        kind = np.float64 if exact else np.int64  # float products are exact up to 2^53
        queries, low, high = vectors.astype(kind), self.low.astype(kind), self.high.astype(kind)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        best, worst = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        mine, first, last = labels[:, None], self.first_label[None], self.last_label[None]
        wanted = (first <= mine) & (mine <= last) if same_label else (first != mine) | (mine != last)
        wanted &= worst <= most.max(1)[:, None]
        order = np.where(wanted, -best, np.inf).argsort(1, kind="stable")
        turns = wanted.sum(1)

        windows = least.shape[1]
        found = tuple(np.empty(0, np.int64) for _ in range(3))  # query * windows + window, score, row id
        bar = least.copy()
        active = np.arange(len(ids))
        for turn in range(len(self.leaves)):
            active = active[turns[active] > turn]
            active = active[best[active, order[active, turn]] >= bar[active].min(1)]
            if not len(active):
                break
            leaf_of = order[active, turn]
            new = [found]
            for leaf in np.unique(leaf_of):
                asking, rows = active[leaf_of == leaf], self.leaves[leaf]
                scores = queries[asking] @ self.vectors[leaf].T.astype(kind)
                near = (scores >= bar[asking].min(1)[:, None]) & (scores <= most[asking].max(1)[:, None])
                q, r = near.nonzero()
                value, q, r = scores[q, r].astype(np.int64), asking[q], rows[r]
                fits = ((self.labels[r] == labels[q]) == same_label) & (self.ids[r] != ids[q])
                for w in range(windows):
                    hit = fits & (value >= bar[q, w]) & (value <= most[q, w])
                    new.append((q[hit] * windows + w, value[hit], self.ids[r[hit]]))
            found = _first(*map(np.concatenate, zip(*new)), k)
            full, start, count = np.unique(found[0], return_index=True, return_counts=True)
            done = count == k
            bar.reshape(-1)[full[done]] = found[1][start[done] + k - 1]
        return found[0] // windows, found[0] % windows, found[1], found[2]


def _first(slot: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each slot, the smaller id first on equal ones."""
    order = np.lexsort((row, -score, slot))
    slot, score, row = slot[order], score[order], row[order]
    _, start, count = np.unique(slot, return_index=True, return_counts=True)
    keep = np.arange(len(slot)) - np.repeat(start, count) < k
    return slot[keep], score[keep], row[keep]


def unbounded(n: int) -> tuple[np.ndarray, np.ndarray]:
    """One window per query that takes every score."""
    return np.full((n, 1), _LEAST), np.full((n, 1), np.iinfo(np.int64).max)
