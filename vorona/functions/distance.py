"""Squared Euclidean distance as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_dist(cols: Sequence[Column | str], centre: Sequence[float]) -> Column:
    """Sum of squared differences, no square root.

    Terms are added left to right as ``(v - c) * (v - c)``, the same order the
    NumPy kernel of the Lloyd loop uses, so both give identical values.
    """
    total = None
    for c, v in zip(cols, centre):
        col = F.col(c) if isinstance(c, str) else c
        diff = col - F.lit(float(v))
        term = diff * diff
        total = term if total is None else total + term
    return total
