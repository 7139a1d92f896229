"""Executed cleaning steps as sentences for the owner of the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, TimestampNTZType, TimestampType


def plain_value(value: Column, dtype: DataType) -> Column:
    """A cell as people write it: 12.0, True, 2026-01-31 08:30:00.123456.

    Numbers have no exponent, and times a fraction of six digits or none.
    """
    text = value.cast("string")
    if isinstance(dtype, BooleanType):
        return F.initcap(text)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    if isinstance(dtype, NumericType):
        digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", "")
        whole = F.regexp_replace(digits, r"\.$", ".0")
        return F.when(text.contains("E"), F.coalesce(whole, text)).otherwise(
            _endless(value, text))
    return text


def _endless(number: Column, text: Column) -> Column:
    return (F.when(number.isNull() | F.isnan(number), "nan")
            .when(number == float("inf"), "inf").when(number == float("-inf"), "-inf")
            .otherwise(text))


def two_decimals(number: Column) -> Column:
    """A number rounded before, with two decimals; ``nan`` if there is none."""
    return _endless(number, F.format_string("%.2f", number))


def change_text() -> Column:
    """The sentence of an executed step, from the columns of ``GroupCleanResult.steps``."""
    action, column = F.col("action"), F.col("column_name")
    affected, missing = F.col("affected").cast("string"), F.col("missing").cast("string")
    statistic = two_decimals(F.col("fill_value").try_cast("double"))

    def filled(name: str, value: Column) -> Column:
        return F.concat(F.lit("Filled "), missing, F.lit(" missing values in "), column,
                        F.lit(f" with {name} ("), value, F.lit(")"))

    return (F.when(action == "drop_missing", F.concat(
                F.lit("Dropped "), affected, F.lit(" rows with missing values in "), column))
            .when(action == "fill_mean", filled("mean", statistic))
            .when(action == "fill_median", filled("median", statistic))
            .when(action == "fill_mode", filled("mode", F.col("mode")))
            .when(action == "cap_outliers", F.concat(
                F.lit("Capped "), affected, F.lit(" outliers in "), column, F.lit(" to range ["),
                two_decimals(F.col("lower_fence")), F.lit(", "),
                two_decimals(F.col("upper_fence")), F.lit("]")))
            .when(action == "remove_outliers", F.concat(
                F.lit("Removed "), affected, F.lit(" rows with outliers in "), column))
            .when(action == "strip_whitespace", F.concat(
                F.lit("Stripped whitespace from "), column))
            .otherwise(F.concat(F.lit("Removed "), affected, F.lit(" duplicate rows"))))
