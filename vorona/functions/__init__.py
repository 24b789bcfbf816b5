"""Column expressions shared by the operators."""

from vorona.functions.numeric import (
    NUMBER_PATTERN,
    is_finite,
    is_infinite,
    is_missing,
    parse_number,
    trim_blanks,
)
from vorona.functions.formatting import fixed_decimals
from vorona.functions.distance import sq_dist

__all__ = [
    "NUMBER_PATTERN",
    "is_finite",
    "is_infinite",
    "is_missing",
    "parse_number",
    "trim_blanks",
    "fixed_decimals",
    "sq_dist",
]
