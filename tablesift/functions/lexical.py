"""What type a text spells.

Used to type CSV columns and, on request, to find text columns whose values
spell several types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns: an integer (optional sign, digits) and a decimal
# numeral (digits with one decimal point and/or an exponent).
INT_PATTERN = r"^[+-]?[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The texts that spell a boolean.
BOOL_VALUES = ("True", "False")
# Kinds that together still make a plain numeric column.
NUMERIC_KINDS = ("float", "int")


def lexical_kind(value: Column) -> Column:
    """'int', 'float', 'bool' or 'str'; surrounding white space makes 'str'."""
    return (F.when(value.rlike(INT_PATTERN), "int")
            .when(value.rlike(FLOAT_PATTERN), "float")
            .when(value.isin(*BOOL_VALUES), "bool")
            .otherwise("str"))


def only_numeric_kinds(kinds: Column) -> Column:
    """True when a set of kinds is exactly int and float."""
    return F.array_sort(kinds) == F.array(*[F.lit(k) for k in NUMERIC_KINDS])
