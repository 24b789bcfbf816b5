"""Starting centroids: evenly spaced rows, seeded random rows, a given set.

Positions are 0-based ranks in a stable order (see
:mod:`vorona.operators.positions`).  Only the K chosen rows ever reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorona.operators.positions import rows_at_positions


def even_positions(n: int, k: int) -> list[int]:
    """Position j * floor(n / k) for j = 0..k-1 (all 0 when n < k)."""
    if k <= 0:
        raise ValueError("k must be positive")
    if n <= 0:
        raise ValueError("no rows to start from")
    step = n // k
    return [j * step for j in range(k)]


def random_positions(n: int, k: int, seed: int) -> list[int]:
    """K positions drawn uniformly from [0, n) with replacement, seeded."""
    if k <= 0:
        raise ValueError("k must be positive")
    if n <= 0:
        raise ValueError("no rows to start from")
    rng = np.random.default_rng(seed)
    return [int(p) for p in rng.integers(0, n, size=k)]


def rows_for_positions(points: DataFrame, order_by: Sequence[str],
                       positions: Sequence[int], value_cols: Sequence[str],
                       extra: Sequence[str] = (), n: int | None = None) -> list[dict]:
    """The row at each requested position, in request order (repeats kept)."""
    held: list[DataFrame] = []
    try:
        picked = (rows_at_positions(points.select(*dict.fromkeys([*extra, *value_cols, *order_by])),
                                    order_by, positions, n=n, held=held)
                  .select("pos", *extra, *value_cols).collect())
    finally:
        for rows in reversed(held):
            rows.unpersist()
    by_pos = {r["pos"]: r.asDict() for r in picked}
    missing = [p for p in positions if p not in by_pos]
    if missing:
        raise ValueError(f"positions out of range: {missing[:5]}")
    return [by_pos[p] for p in positions]


def start_matrix(rows: Sequence[dict], value_cols: Sequence[str]) -> np.ndarray:
    return np.array([[float(r[c]) for c in value_cols] for r in rows], dtype=np.float64)


def even_start(points: DataFrame, order_by: Sequence[str], k: int,
               value_cols: Sequence[str], n: int | None = None,
               extra: Sequence[str] = ()) -> tuple[np.ndarray, list[dict]]:
    """Centroid j = row at position j * floor(n / k)."""
    n = points.count() if n is None else n
    positions = even_positions(n, k)
    rows = rows_for_positions(points, order_by, positions, value_cols, extra, n)
    return start_matrix(rows, value_cols), rows


def given_start(start_centroids: DataFrame, start_set: str,
                value_cols: Sequence[str] = ("x", "y", "z")) -> np.ndarray:
    """Centroids of one named start set, ordered by cluster index."""
    rows = (start_centroids.where(F.col("start_set") == start_set)
            .dropDuplicates(["start_set", "cluster"])
            .orderBy("cluster").collect())
    if not rows:
        raise ValueError(f"no start set {start_set!r}")
    idx = [r["cluster"] for r in rows]
    if idx != list(range(len(rows))):
        raise ValueError(f"start set {start_set!r} has clusters {idx}, expected 0..k-1")
    return np.array([[float(r[c]) for c in value_cols] for r in rows], dtype=np.float64)
