"""Population standardisation and principal axes from one aggregation pass.

Each task turns its clean rows into one small block: their number, the mean of every
feature and the cross products of the deviations from it.  Two blocks merge exactly
with a correction for the distance of their means, first within Spark and at the end,
a block per core, on the driver.  The data is scanned once for the whole preparation,
and large values of little spread lose no digits.  The covariance of the standardised
features follows by dividing by the scales.  NumPy's ``eigh`` gives the axes of the
D x D matrix; scores are then plain column arithmetic with the fitted literals.

Conventions: deviation with divisor n, a feature with deviation 0 is scaled
by 1 (it standardises to 0.0); each axis is signed so that its loading of
largest magnitude is positive, magnitudes within ``SIGN_TIE`` counting as
equal, the lowest feature position then deciding.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGN_TIE = 1e-9


@dataclass
class Moments:
    """Count, means, population deviations and covariance of the features."""

    features: list[str]
    n: int
    mean: np.ndarray
    std: np.ndarray
    cov: np.ndarray  # population covariance of the raw features

    @property
    def scale(self) -> np.ndarray:
        return np.where(self.std == 0.0, 1.0, self.std)

    def standardised_cov(self) -> np.ndarray:
        s = self.scale
        return self.cov / np.outer(s, s)

    def standardised(self, named: bool = True) -> list[Column]:
        """``(v - mean) / scale`` per feature, named after the feature."""
        # a constant feature is exactly 0, not the rounding error of its mean
        cols = [(F.col(f) - F.lit(float(m))) / F.lit(float(s)) if s else F.lit(0.0)
                for f, m, s in zip(self.features, self.mean, self.std)]
        return [c.alias(f) for c, f in zip(cols, self.features)] if named else cols


def _merged(blocks: Iterable[np.ndarray], d: int) -> np.ndarray:
    """One block (n, means, cross products) from many."""
    total = np.zeros(1 + d + d * d)
    for block in blocks:
        n, m = total[0], block[0]
        if n == 0 or m == 0:
            total = total if m == 0 else block.copy()
            continue
        apart = block[1:1 + d] - total[1:1 + d]
        total[1 + d:] += block[1 + d:] + np.outer(apart, apart).ravel() * (n * m / (n + m))
        total[1:1 + d] += apart * (m / (n + m))
        total[0] = n + m
    return total


def _block(X: np.ndarray) -> np.ndarray:
    """The block of some rows; deviations from the first row keep constant features exact."""
    Y = X - X[0]
    mean = Y.mean(axis=0)
    Y -= mean
    return np.concatenate([[len(X)], X[0] + mean, (Y.T @ Y).ravel()])


def _blocks_by(df: DataFrame, features: Sequence[str], group: Column) -> dict[int, np.ndarray]:
    """One block per value of ``group``, a whole number with few different values."""
    d = len(features)

    def added(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterable[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for key, block in blocks:
            found[key] = _merged([found[key], block], d) if key in found else block
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([b.tobytes() for b in found.values()], pa.binary())], ["key", "block"])

    def rows(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            X = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]).astype(np.float64, copy=False)
            for key in np.unique(keys):
                yield int(key), _block(X[keys == key])

    def blocks(batches):
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), (np.frombuffer(v.as_py()) for v in batch.column(1)))

    schema, cores = "key long, block binary", df.sparkSession.sparkContext.defaultParallelism
    found = (df.select(group.cast("long").alias("_group"), *features).mapInArrow(lambda batches: added(rows(batches)), schema)
             .repartition(cores).mapInArrow(lambda batches: added(blocks(batches)), schema).collect())
    parts: dict[int, list[np.ndarray]] = {}
    for key, block in sorted(map(tuple, found)):
        parts.setdefault(key, []).append(np.frombuffer(block))
    return {key: _merged(of, d) for key, of in parts.items()}


def fit_moments_by(df: DataFrame, features: Sequence[str], group: Column) -> dict[int, Moments]:
    """Moments of the clean rows of each group (a whole number with few values), in one pass."""
    feats, d, out = list(features), len(features), {}
    for key, total in _blocks_by(df, feats, group).items():
        cov = total[1 + d:].reshape(d, d) / total[0]
        out[key] = Moments(feats, int(total[0]), total[1:1 + d], np.sqrt(np.diag(cov)), cov)
    return out


def fit_moments(df: DataFrame, features: Sequence[str]) -> Moments:
    """Count, means, deviations and covariance of clean rows in one pass."""
    found = fit_moments_by(df, features, F.lit(0))
    if not found:
        raise ValueError("no clean rows to fit")
    return found[0]


@dataclass
class Axes:
    """The leading principal axes of standardised features."""

    features: list[str]
    n: int
    eigenvalues: np.ndarray   # all D, descending
    loadings: np.ndarray      # k x D, signed

    @property
    def k(self) -> int:
        return len(self.loadings)

    def variance(self) -> np.ndarray:
        """Sample variance of each score (eigenvalue times n / (n - 1))."""
        factor = self.n / (self.n - 1) if self.n > 1 else float("nan")
        return self.eigenvalues[: self.k] * factor

    def ratio(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues[: self.k] / total if total else np.zeros(self.k)

    def scores(self, standardised: Sequence[Column], names: Sequence[str]) -> list[Column]:
        """Dot products of the standardised row with each axis."""
        out = []
        for axis, name in zip(self.loadings, names):
            total = None
            for w, z in zip(axis, standardised):
                term = z * F.lit(float(w))
                total = term if total is None else total + term
            out.append(total.alias(name))
        return out


def _sign(axis: np.ndarray) -> np.ndarray:
    mags = np.abs(axis)
    top = mags.max()
    lead = int(np.nonzero(mags >= top - SIGN_TIE)[0][0])
    return axis if axis[lead] >= 0 else -axis


def fit_axes(moments: Moments, k: int = 3) -> Axes:
    """Top ``k`` eigenvectors of the standardised covariance."""
    cov = moments.standardised_cov()
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    loadings = np.array([_sign(vecs[:, c]) for c in range(k)])
    return Axes(list(moments.features), moments.n, vals, loadings)
