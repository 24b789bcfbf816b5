"""Nearest centroid of many points at once, exact for any number of centroids.

The centroids are split at the median of their widest dimension until at most
``LEAF`` are left together, and each part keeps its bounding box.  A point first
takes the nearest centroid of the part it falls into; a part is then looked at
only by points that are no farther from its box than from the centroid they have.
With up to ``LEAF`` centroids there is one part, and every distance is computed.

Squared distances are summed dimension by dimension, in the order of the column
expressions of :mod:`vorona.operators.assign`, and so are those to a box.  Rounding
never makes the box farther than a centroid in it, so nothing is lost to it, and
exact ties go to the lowest index.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# The index is built in Python workers.  Shipping this module by value means
# executors need only NumPy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = 32
# Rows measured at once against each centroid, few enough for a core's cache.
MEASURED_ROWS = 1 << 13


def squared_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """n x K squared distances."""
    d = np.zeros((len(X), len(C)))
    for i in range(X.shape[1]):
        diff = X[:, i:i + 1] - C[None, :, i]
        d += diff * diff
    return d


def nearest_of_few(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like the least of :func:`squared_distances` per row, to the last digit: its place in C (the first of equals) and value.

    One centroid after the other is measured to many rows, whole columns at a time.
    """
    at, least = np.zeros(len(X), dtype=np.int64), np.full(len(X), np.inf)
    for a in range(0, len(X), MEASURED_ROWS):
        columns = np.ascontiguousarray(X[a:a + MEASURED_ROWS].T)
        place, best = at[a:a + MEASURED_ROWS], least[a:a + MEASURED_ROWS]
        d, diff, nearer = np.empty(len(best)), np.empty(len(best)), np.empty(len(best), dtype=bool)
        for j, centroid in enumerate(C):
            d.fill(0.0)
            for x, c in zip(columns, centroid):
                np.subtract(x, c, out=diff)
                np.multiply(diff, diff, out=diff)
                np.add(d, diff, out=d)
            np.less(d, best, out=nearer)
            np.copyto(place, j, where=nearer)
            np.minimum(best, d, out=best)
    return at, least


def box_distances(X: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each row of X to the nearest place of a box."""
    d = np.zeros(len(X))
    for i in range(X.shape[1]):
        gap = np.maximum(np.maximum(low[i] - X[:, i], X[:, i] - high[i]), 0.0)
        d += gap * gap
    return d


class CentroidIndex:
    """Finds the nearest active centroid; ``active`` False takes one out."""

    def __init__(self, centroids: np.ndarray, active: np.ndarray | None = None):
        self.centroids = np.asarray(centroids, dtype=np.float64)
        every = np.arange(len(self.centroids)) if active is None else np.flatnonzero(active)
        if not len(every):
            raise ValueError("no active centroid")
        self.distances = 0          # computed so far, those to boxes included
        self.root = self._part(every)

    def _part(self, members: np.ndarray) -> tuple:
        """(low, high, members) of a leaf, (low, high, None, dimension, value, left, right) of a split."""
        C = self.centroids[members]
        low, high = C.min(axis=0), C.max(axis=0)
        if len(members) <= LEAF:
            return low, high, members
        dim = int((high - low).argmax())
        order = np.argsort(C[:, dim], kind="stable")
        half = len(members) // 2
        left, right = np.sort(members[order[:half]]), np.sort(members[order[half:]])
        return low, high, None, dim, C[order[half], dim], self._part(left), self._part(right)

    def _look(self, X: np.ndarray, rows: np.ndarray, members: np.ndarray, label: np.ndarray, best: np.ndarray) -> None:
        d = squared_distances(X[rows], self.centroids[members])
        self.distances += d.size
        at = d.argmin(axis=1)
        least, found = d[np.arange(len(rows)), at], members[at]
        better = (least < best[rows]) | ((least == best[rows]) & (found < label[rows]))
        label[rows[better]], best[rows[better]] = found[better], least[better]

    def nearest(self, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest centroid per row."""
        if self.root[2] is not None:                # one part: nothing to search
            at, least = nearest_of_few(X, self.centroids[self.root[2]])
            self.distances += len(X) * len(self.root[2])
            return self.root[2][at], least
        label, best = np.full(len(X), len(self.centroids)), np.full(len(X), np.inf)
        home = np.zeros(len(X), dtype=np.int64)     # the part whose centroids a row has seen
        parts = [(self.root, np.arange(len(X)))]
        while parts:
            part, rows = parts.pop()
            if part[2] is not None:
                self._look(X, rows, part[2], label, best)
                home[rows] = part[2][0]
            else:
                left = X[rows, part[3]] < part[4]
                parts += [(part[5], rows[left]), (part[6], rows[~left])]
        parts = [(self.root, np.arange(len(X)))]
        while parts:
            part, rows = parts.pop()
            if part is not self.root:
                self.distances += len(rows)
                rows = rows[box_distances(X[rows], part[0], part[1]) <= best[rows]]
            if not len(rows):
                continue
            if part[2] is not None:
                rows = rows[home[rows] != part[2][0]]
                self._look(X, rows, part[2], label, best)
            else:
                parts += [(part[5], rows), (part[6], rows)]
        return label, best


def nearest(X: np.ndarray, C: np.ndarray, active: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest active centroid per row."""
    return CentroidIndex(C, active).nearest(X)
