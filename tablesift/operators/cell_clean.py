"""Cleaning of many small tables held as one long table of cells.

The counterpart of ``cell_audit``, for the same cells: every table (an uploaded
file, say) has its own columns, and any number of tables is cleaned in one job.
Each function returns all cells in the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.functions.text import strip_ws
from tablesift.operators.cell_audit import row_contents
from tablesift.operators.order import order_statistics
from tablesift.session import join_stats, materialize


def fill_with_median(cells: DataFrame, key: str = "file_id") -> DataFrame:
    """Missing numbers become the median of their column's present ones.

    A column without any number stays as it is.
    """
    column = [key, "ordinal"]
    medians = order_statistics(cells.where("num is not null").select(*column, "num"), column,
                               "num", [0.5], names=["__median"]).drop("n")
    filled = join_stats(cells, medians, column, how="left")
    return filled.withColumn("num", F.when(F.col("numeric"), F.coalesce("num", "__median"))
                             ).select(*cells.columns)


def strip_text(cells: DataFrame) -> DataFrame:
    """Text loses white space at both ends; all-blank text becomes empty, not missing."""
    return (cells.withColumn("pad_text", strip_ws(F.col("pad_text")))
            .withColumn("value", F.coalesce("pad_text", "value")))


def drop_repeated_rows(cells: DataFrame, key: str = "file_id") -> DataFrame:
    """Of a table's rows that are equal in all columns, the first stays."""
    first = row_contents(cells, key).groupBy(key, "__sig").agg(F.min("row_id").alias("row_id"))
    return cells.join(first.select(key, "row_id"), [key, "row_id"], "left_semi")


def clean_cells(cells: DataFrame, key: str = "file_id") -> DataFrame:
    """Fill numbers, strip text, then drop rows that repeat an earlier one."""
    filled = strip_text(fill_with_median(materialize(cells), key))
    return drop_repeated_rows(materialize(filled), key)
