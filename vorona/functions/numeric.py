"""Numeric checks and strict number parsing as Spark column expressions.

Spark's own cast is more lenient than the strict loader wants: it accepts
``1.5d`` and ``1.5f`` and it ignores surrounding white space, so a field is
first matched against an explicit decimal pattern and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict decimal number: optional sign, digits with an optional point and
# further digits, or a point and digits, then an optional exponent; or one of
# the words nan, inf, infinity in any case with an optional sign.  It ends in
# \z because $ would also match before a line break at the end.
NUMBER_PATTERN = (
    r"^(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([e][+-]?[0-9]+)?|nan|inf|infinity)\z"
)

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True when the value is present, not NaN and not +/-Infinity (never null)."""
    col = _col(c)
    return F.coalesce(col.isNotNull() & (F.abs(col) < F.lit(_INF)), F.lit(False))


def is_missing(c: Column | str) -> Column:
    """True when the value is null or NaN."""
    col = _col(c)
    return col.isNull() | F.coalesce(F.isnan(col), F.lit(False))


def is_infinite(c: Column | str) -> Column:
    """True when the value is +Infinity or -Infinity (null is not infinite)."""
    return F.coalesce(F.abs(_col(c)) == F.lit(_INF), F.lit(False))


def trim_blanks(c: Column | str) -> Column:
    """Remove spaces and tabs from both ends."""
    return F.btrim(_col(c), F.lit(" \t"))


def parse_number(c: Column | str) -> Column:
    """DOUBLE value of a strictly numeric text field, else null.

    The field is trimmed of spaces and tabs; ``nan`` gives NaN and ``inf`` /
    ``infinity`` give Infinity.
    """
    field = trim_blanks(c)
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))
