"""Numeric helpers: missing cells and NumPy-style rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_float_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(col: Column, dtype: DataType) -> Column:
    """A cell is missing when it is null, or NaN in a floating column."""
    if is_float_type(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(col: Column) -> Column:
    """Turn NaN into null so that counts, averages and orderings skip it."""
    return F.when(~F.isnan(col), col)


def round_even(col: Column, digits: int) -> Column:
    """Round half to even on the binary value, as NumPy's ``around`` does.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal
    spelling; ``rint(x * 10^d) / 10^d`` is NumPy's rule.  Infinities and
    nulls pass through unchanged.
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
