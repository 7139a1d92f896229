"""Cleaning jobs over the intake table.

Single-step jobs apply one repair to the whole table.  The fixed plan is

    fill_median(amount), strip_whitespace(region_code), drop_missing(status),
    remove_outliers(quantity), then remove_duplicates

with each statistic computed on the rows the earlier steps left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.operators import clean
from tablesift.operators.audit import SUMMARY_COLUMNS, audit
from tablesift.operators.evidence import preview
from tablesift.session import materialize
from tablesift.sources.csv_export import export_folder, read_csv_text, write_csv
from tablesift.sources.tables import (
    INTAKE_DATA,
    INTAKE_LINEAGE,
    INTAKE_ORDER,
    intake,
    intake_spec,
)

FIXED_PLAN = (
    ("amount", "fill_median"),
    ("region_code", "strip_whitespace"),
    ("status", "drop_missing"),
    ("quantity", "remove_outliers"),
)


def _one_step(spark: SparkSession, data_dir: str, column: str, action: str
              ) -> DataFrame:
    df = intake(spark, data_dir)
    result = clean.clean_table(df, intake_spec(df), [(column, action)],
                               with_log=False)
    return result.data.select(*df.columns)


def drop_missing_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop intake rows whose amount is null or NaN."""
    return _one_step(spark, data_dir, "amount", "drop_missing")


def fill_mean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing quantity with the mean of the present quantities."""
    return _one_step(spark, data_dir, "quantity", "fill_mean")


def fill_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing amount with the median of the present amounts."""
    return _one_step(spark, data_dir, "amount", "fill_median")


def fill_mode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing status with the commonest status text."""
    return _one_step(spark, data_dir, "status", "fill_mode")


def cap_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip amount to its 1.5 IQR fences."""
    return _one_step(spark, data_dir, "amount", "cap_outliers")


def remove_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only rows whose amount lies within its fences."""
    return _one_step(spark, data_dir, "amount", "remove_outliers")


def strip_region_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip white space from both ends of region_code."""
    return _one_step(spark, data_dir, "region_code", "strip_whitespace")


def remove_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row, in load order, of each set of equal rows."""
    df = intake(spark, data_dir)
    return clean.remove_duplicates(df, intake_spec(df), list(INTAKE_ORDER))


def run_fixed_plan(spark: SparkSession, data_dir: str, with_log: bool = False
                   ) -> clean.CleanResult:
    df = intake(spark, data_dir)
    result = clean.clean_table(df, intake_spec(df), FIXED_PLAN, dedupe=True,
                               order=list(INTAKE_ORDER), with_log=with_log)
    result.data = result.data.select(*df.columns)
    return result


def clean_fixed_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intake table after the fixed ordered cleaning plan."""
    return run_fixed_plan(spark, data_dir).data


def fixed_plan_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of the fixed plan changed, with row counts."""
    result = run_fixed_plan(spark, data_dir, with_log=True)
    return clean.change_log_frame(spark, result.changes)


def cleaned_preview(spark: SparkSession, data_dir: str, rows: int = 20
                    ) -> DataFrame:
    """The first twenty rows of the cleaned intake table in load order."""
    return preview(clean_fixed_plan(spark, data_dir), list(INTAKE_ORDER), rows)


def audit_after_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit before and after the fixed plan to show what it gained."""
    df = intake(spark, data_dir)
    spec = intake_spec(df)
    before = audit(df, spec).select(F.lit("before").alias("stage"),
                                    *SUMMARY_COLUMNS)
    # The audit reads the cleaned rows in several passes; checkpoint them
    # once instead of re-running the plan (and its deduplication) per pass.
    cleaned = materialize(clean_fixed_plan(spark, data_dir))
    after = audit(cleaned, intake_spec(cleaned)).select(
        F.lit("after").alias("stage"), *SUMMARY_COLUMNS)
    return before.unionByName(after)


def export_cleaned_csv(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Write the cleaned table as CSV (no lineage columns) and read it back.

    Without ``out_dir`` the files go to a new folder under the session's
    shared checkpoint folder.
    """
    cleaned = clean_fixed_plan(spark, data_dir).drop(*INTAKE_LINEAGE)
    path = out_dir or export_folder(spark, "cleaned-intake")
    write_csv(cleaned, path)
    return read_csv_text(spark, path, list(INTAKE_DATA))
