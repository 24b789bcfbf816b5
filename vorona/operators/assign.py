"""Nearest-centroid assignment as column expressions (no shuffle, no UDF).

The K centroids become literals of the plan, so assignment is a narrow
projection that stays inside whole-stage code generation: one squared
distance column per centroid, their ``least``, and the lowest index whose
distance equals it.  Dropped centroids (``active`` False) take no part.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.functions.distance import sq_dist


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def distance_columns(df: DataFrame, cols: Sequence[str | Column], centroids: np.ndarray,
                     prefix: str = "_d") -> tuple[DataFrame, list[str]]:
    """``df`` with one squared-distance column per centroid."""
    names = [f"{prefix}{j}" for j in range(len(centroids))]
    exprs = [sq_dist(_cols(cols), c).alias(nm) for nm, c in zip(names, centroids)]
    return df.select("*", *exprs), names


def assign(df: DataFrame, cols: Sequence[str | Column], centroids: np.ndarray,
           active: np.ndarray | None = None, label: str = "cluster",
           distance: str | None = None, second: str | None = None) -> DataFrame:
    """Add the nearest centroid index (lowest index on exact ties).

    ``distance`` names a column for the winning squared distance, ``second``
    one for the second-least distance over the other indexes (equal to the
    least when two tie).
    """
    centroids = np.asarray(centroids, dtype=np.float64)
    k = len(centroids)
    if active is None:
        active = np.ones(k, dtype=bool)
    live = [j for j in range(k) if active[j]]
    if not live:
        raise ValueError("no active centroid")
    staged, names = distance_columns(df, cols, centroids[live])
    dist = [F.col(n) for n in names]
    least = F.least(*dist) if len(dist) > 1 else dist[0]
    staged = staged.withColumn("_dmin", least)
    pick = None
    for j, d in zip(live, dist):
        cond = d == F.col("_dmin")
        pick = F.when(cond, F.lit(j)) if pick is None else pick.when(cond, F.lit(j))
    out = staged.withColumn(label, pick.cast("int"))
    if distance:
        out = out.withColumn(distance, F.col("_dmin"))
    if second:
        if len(dist) > 1:
            out = out.withColumn(second, F.element_at(F.sort_array(F.array(*dist)), 2))
        else:
            out = out.withColumn(second, F.lit(None).cast("double"))
    return out.drop(*names, "_dmin")


def all_distances(df: DataFrame, cols: Sequence[str | Column], centroids: np.ndarray,
                  keep: Sequence[str] = ("id",)) -> DataFrame:
    """One row per point and centroid: ``keep`` columns, cluster, d2.

    Generated with ``posexplode`` of a distance array, so it is a narrow
    operation: no join with the centroid table.
    """
    dists = F.array(*[sq_dist(_cols(cols), c) for c in np.asarray(centroids, dtype=np.float64)])
    return (df.select(*keep, F.posexplode(dists).alias("cluster", "d2"))
              .withColumn("cluster", F.col("cluster").cast("int")))
