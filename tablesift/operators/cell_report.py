"""Full audit reports of many small tables held as one long table of cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.operators.cell_audit import audit_cells, cell_issues, cell_profile
from tablesift.operators.report import report_id
from tablesift.session import materialize

_FINDING = "array<struct<column:string,count:bigint,percentage:double,examples:array<{}>>>"
_STATISTICS = ("dtype", "non_null_count", "null_count", "unique_count",
               "mean", "std", "min", "max", "median")


def _findings(kinds: list[str], examples: Column, element: str) -> Column:
    """A table's findings of some kinds by column; one column's in the order of ``kinds``."""
    place = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    listed = F.array_sort(F.collect_list(F.when(F.col("kind").isin(*kinds), F.struct(
        "ordinal", place.alias("place"),
        F.struct(F.col("column_name").alias("column"), F.col("issue_count").alias("count"),
                 "percentage", examples.alias("examples")).alias("finding")))))
    return listed["finding"].cast(_FINDING.format(element))


def cell_reports(cells: DataFrame, key: str = "file_id") -> DataFrame:
    """One nested report per table: size, score, findings with examples, duplicates
    and column statistics.

    ``cells`` has the columns that ``cell_audit`` describes.  A table without
    findings of a kind has an empty list there.
    """
    cells = materialize(cells)
    audits = audit_cells(cells, key, ready=True).select(
        key, "total_rows", "total_columns", "quality_score")
    duplicate = F.first(F.when(F.col("kind") == "duplicate", F.struct(
        F.col("issue_count").alias("total_duplicates"), "percentage",
        F.col("example_rows").alias("duplicate_row_indices"))), ignorenulls=True)
    rows = F.transform("example_rows", lambda r: F.concat(F.lit("Row "), r.cast("string")))
    oddity = F.array(F.when(
        F.col("kind") == "mixed_type",
        F.concat(F.lit("Types found: "), F.array_join("kinds", ", ")))
        .otherwise("Leading/trailing whitespace detected"))
    issues = cell_issues(cells, key, ready=True).groupBy(key).agg(
        _findings(["missing"], rows, "string").alias("missing_values"),
        _findings(["outlier"], F.col("example_values"), "double").alias("outliers"),
        duplicate.alias("duplicates"),
        _findings(["mixed_type", "whitespace"], oddity, "string").alias("inconsistencies"))
    columns = cell_profile(cells, key, ready=True).groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct("ordinal", F.struct(F.col("column_name").alias("column"), *_STATISTICS)
                 .alias("statistics"))))["statistics"].alias("column_stats"))

    none = F.struct(F.lit(0).cast("bigint").alias("total_duplicates"),
                    F.lit(0.0).alias("percentage"),
                    F.array().cast("array<bigint>").alias("duplicate_row_indices"))
    return audits.join(issues, key, "left").join(columns, key, "left").select(
        key, "total_rows", "total_columns", "quality_score",
        *[F.coalesce(c, F.array()).alias(c) for c in ("missing_values", "outliers")],
        F.coalesce("duplicates", none).alias("duplicates"),
        F.coalesce("inconsistencies", F.array()).alias("inconsistencies"), "column_stats")


def report_documents(reports: DataFrame, key: str, created_at: dt.datetime) -> DataFrame:
    """Reports with a ``filename`` as rows of a report store: report_id, source_name,
    created_at and the report as a JSON document.

    The same file always gets the same id.
    """
    made = F.lit(created_at).cast("timestamp_ntz")
    named = reports.withColumn("id", report_id(F.col("filename"), F.col(key)))
    fields = [c for c in reports.columns if c != key]
    return named.select(
        F.col("id").alias("report_id"), F.col("filename").alias("source_name"),
        made.alias("created_at"),
        F.to_json(F.struct("id", made.alias("timestamp"), *fields),
                  {"ignoreNullFields": "false"}).alias("report"))
