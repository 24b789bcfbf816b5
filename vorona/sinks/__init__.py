"""Writers for labels, labelled points, scores and centroids.

CSV outputs are folders of part files with a header line each.  Sorted
outputs use ``orderBy``, which range-partitions the rows, so part files in
name order hold ascending keys and no single task sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vorona.functions.formatting import fixed_decimals


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as CSV with a header line, optionally sorted; returns ``path``."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_labels(labels: DataFrame, path: str) -> str:
    """``id,cluster`` CSV in ascending id across the folder."""
    return write_csv(labels.select("id", "cluster"), path, order_by=["id"])


def write_labelled_points(labelled: DataFrame, path: str, with_id: bool = True,
                          coords: Sequence[str] = ("x", "y", "z"), places: int = 6) -> str:
    """``[id,]x,y,z,cluster`` CSV in id order, coordinates with fixed decimals."""
    cols = [fixed_decimals(c, places).alias(c) for c in coords]
    ordered = labelled.orderBy("id")
    picked = ordered.select(*(["id"] if with_id else []), *cols, "cluster")
    picked.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def write_centroids(rows: Sequence[tuple], path: str, spark, dims: Sequence[str]) -> str:
    """Final centroids as a small Parquet table: cluster, coordinates, n."""
    schema = "cluster int, " + ", ".join(f"{d} double" for d in dims) + ", n long"
    flat = [(j, *(vals if vals is not None else [None] * len(dims)), n) for j, vals, n in rows]
    spark.createDataFrame(flat, schema).coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def write_centroids_csv(centroids: np.ndarray, path: str, spark: SparkSession, dims: Sequence[str] = ("x", "y", "z")) -> str:
    """``cluster,x,y,z`` CSV in ascending cluster order; values read back as the same doubles."""
    rows = [(j, *(float(v) for v in values)) for j, values in enumerate(centroids)]
    schema = ", ".join(["cluster int", *(f"{d} double" for d in dims)])
    return write_csv(spark.createDataFrame(rows, schema).coalesce(1), path)


__all__ = ["write_csv", "write_labels", "write_labelled_points", "write_parquet",
           "write_centroids", "write_centroids_csv"]
