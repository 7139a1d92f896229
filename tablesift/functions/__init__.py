"""Column expressions shared by the operators."""

from tablesift.functions.numbers import is_missing, nan_to_null, round_even
from tablesift.functions.scoring import grade, quality_score
from tablesift.functions.text import WHITESPACE, is_padded, strip_ws

__all__ = [
    "WHITESPACE",
    "grade",
    "is_missing",
    "is_padded",
    "nan_to_null",
    "quality_score",
    "round_even",
    "strip_ws",
]
