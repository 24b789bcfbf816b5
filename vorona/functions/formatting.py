"""Text formats used by the writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(c: Column | str, places: int = 6) -> Column:
    """Fixed notation with exactly ``places`` decimals, e.g. ``-0.000000``.

    Java's formatter rounds half away from zero and keeps the minus sign of a
    negative value that rounds to zero.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.format_string(f"%.{places}f", col)
