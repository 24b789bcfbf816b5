"""A saved K-means model: a CSV folder with the header ``cluster,x,y,z``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def centroid_rows(spark: SparkSession, path: str, dims: Sequence[str] = ("x", "y", "z")) -> DataFrame:
    """The rows of the folder; columns are checked against the header."""
    schema = ", ".join(["cluster int", *(f"{d} double" for d in dims)])
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def read_centroids(spark: SparkSession, path: str, dims: Sequence[str] = ("x", "y", "z")) -> np.ndarray:
    """K x D centroids, whatever the order of the lines.

    Raises ValueError for a model without clusters, one in which a cluster from 0 on
    is missing or repeated, and for a coordinate that is no finite number.
    """
    rows = centroid_rows(spark, path, dims).collect()       # K rows
    clusters = sorted(-1 if r["cluster"] is None else r["cluster"] for r in rows)
    if not rows or clusters != list(range(len(rows))):
        raise ValueError(f"{path}: clusters {clusters}, expected each from 0 on once")
    centroids = np.array([[np.nan if r[d] is None else r[d] for d in dims] for r in sorted(rows, key=lambda r: r["cluster"])])
    if not np.isfinite(centroids).all():
        raise ValueError(f"{path}: a coordinate is no finite number")
    return centroids
