"""How well clusters are separated: mean silhouettes without pairs of points.

The mean squared distance of a point to all members of a cluster is its squared
distance to their mean plus their mean squared distance from it.  Two passes give
everything: one for each cluster's mean and scatter, one that scores every point
against them.  The work grows with points times clusters, the driver sees one number
per task and set of centroids.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vorona.operators.lloyd import LloydFitter, block_points
from vorona.operators.nearest import CentroidIndex, squared_distances

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances held at once per task.
DISTANCES = 1 << 20


def point_silhouettes(X: np.ndarray, label: np.ndarray, n: np.ndarray, means: np.ndarray, scatter: np.ndarray) -> np.ndarray:
    """(b - a) / max(a, b) per point: a to the other members of its cluster, b to those of the nearest other one.

    0 for a point alone in its cluster, without another cluster, or where a and b are 0.
    """
    rows, size = np.arange(len(X)), n[label]
    to_members = squared_distances(X, means) + scatter
    a = to_members[rows, label] * size / np.maximum(size - 1, 1)
    to_members[:, n == 0] = np.inf
    to_members[rows, label] = np.inf
    b = to_members.min(axis=1)
    counted = (size > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
    return np.where(counted, (b - a) / np.where(counted, np.maximum(a, b), 1.0), 0.0)


def mean_silhouettes(fitter: LloydFitter, centroid_sets: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, int]]:
    """(mean silhouette, clusters with members) of all points per set of centroids.

    Every point belongs to its nearest centroid; distances are squared Euclidean.
    """
    stats = fitter.cluster_stats([(i, C, active, None, None) for i, (C, active) in enumerate(centroid_sets)])
    clusters = []
    for i, (C, active) in enumerate(centroid_sets):
        n, sse = np.rint(stats[i][:, 0]), stats[i][:, 1]
        members = np.maximum(n, 1)
        centre = np.where(n[:, None] > 0, C, 0.0)
        means = np.where(n[:, None] > 0, stats[i][:, 3:] / members[:, None], 0.0)
        # scatter around the mean from that around the centroid
        scatter = np.maximum(sse / members - ((means - centre) ** 2).sum(axis=1), 0.0)
        clusters.append((C, active, n, means, scatter))
    dim = fitter.layout.dim

    def kernel(batches):
        sums = np.zeros(len(clusters))
        indexes = [CentroidIndex(C, active) for C, active, *_ in clusters]
        for batch in batches:
            X = block_points(batch, dim)
            for i, (C, _, n, means, scatter) in enumerate(clusters):
                step = max(1, DISTANCES // len(C))
                for part in (X[at:at + step] for at in range(0, len(X), step)):
                    sums[i] += point_silhouettes(part, indexes[i].nearest(part)[0], n, means, scatter).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["set", "total"])

    totals = dict(fitter.blocks.mapInArrow(kernel, "set int, total double").groupBy("set").agg(F.sum("total")).collect())
    return [(totals.get(i, 0.0) / fitter.n if fitter.n else 0.0, int((n > 0).sum())) for i, (_, _, n, _, _) in enumerate(clusters)]
