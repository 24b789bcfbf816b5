"""Labelled 3-D points seen from several angles, binned for plotting.

Instead of drawing on one machine, every point is projected on the view
plane of each angle and counted per (view, bin x, bin y, cluster); the
result is a raster small enough to draw anywhere, whatever the number of
points.  Projection (elevation e, azimuth a): ``u = -x sin a + y cos a``,
``w = -sin e (x cos a + y sin a) + z cos e``.  Bins span [min, max] of each
view's coordinates; the last bin is closed and a zero span gives bin 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four viewing angles of the scatter plots: (name, elevation, azimuth) in degrees.
DEFAULT_VIEWS = [("v0", 20.0, 30.0), ("v1", 20.0, 120.0), ("v2", 20.0, 210.0), ("v3", 90.0, 0.0)]


# Angles for the points of written result files.
FILE_VIEWS = [("e30_a45", 30.0, 45.0), ("e90_a0", 90.0, 0.0), ("e0_a0", 0.0, 0.0), ("e0_a90", 0.0, 90.0)]


def _bin(v: Column, lo: Column, hi: Column, bins: int, least_span: float) -> Column:
    span = hi - lo
    raw = F.floor(F.lit(float(bins)) * (v - lo) / span)
    return (F.when(span <= least_span, F.lit(0))
             .otherwise(F.least(raw, F.lit(bins - 1))).cast("int"))


def view_density(labelled: DataFrame, views: Sequence[tuple[str, float, float]] = DEFAULT_VIEWS,
                 bins: int = 50, per: Sequence[str] = (), least_span: float = 0.0) -> DataFrame:
    """Rows view, bx, by, cluster, n for ``labelled`` (x, y, z, cluster).

    ``per`` names columns whose values are drawn apart, each with bounds of its own
    (``run``, say).  Spans up to ``least_span`` give bin 0.
    """
    projected = []
    for name, elev, azim in views:
        e, a = math.radians(elev), math.radians(azim)
        se, ce, sa, ca = math.sin(e), math.cos(e), math.sin(a), math.cos(a)
        u = -F.col("x") * F.lit(sa) + F.col("y") * F.lit(ca)
        w = (F.lit(-se) * (F.col("x") * F.lit(ca) + F.col("y") * F.lit(sa))
             + F.col("z") * F.lit(ce))
        projected.append(F.struct(F.lit(name).alias("view"), u.alias("u"), w.alias("w")))
    flat = labelled.select(*per, "cluster", F.inline(F.array(*projected)))
    bounds = flat.groupBy(*per, "view").agg(F.min("u").alias("u0"), F.max("u").alias("u1"),
                                      F.min("w").alias("w0"), F.max("w").alias("w1"))
    # without ``per``, one row per view: a size fixed by the number of views
    binned = flat.join(bounds if per else F.broadcast(bounds), [*per, "view"]).select(
        *per, "view", _bin(F.col("u"), F.col("u0"), F.col("u1"), bins, least_span).alias("bx"),
        _bin(F.col("w"), F.col("w0"), F.col("w1"), bins, least_span).alias("by"), "cluster")
    return binned.groupBy(*per, "view", "bx", "by", "cluster").agg(F.count(F.lit(1)).alias("n"))
