"""Intake audits and profiles computed separately for every group of rows in
one job: per load batch, per source file name and per customer account.

Each group gets its own fences, duplicates, findings and score, and the
result for a group equals auditing that group's rows alone.  Groups are
never processed one at a time: every statistic is one grouped aggregate,
exact quantiles sort small groups whole and spread a hot group over many
tasks, and per-group statistics are joined back behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.operators import detect, profile
from tablesift.operators.audit import audit, audit_parts
from tablesift.operators.report import append_reports, build_reports
from tablesift.session import null_safe_join
from tablesift.sources.tables import intake, intake_spec


def _load(spark: SparkSession, data_dir: str):
    df = intake(spark, data_dir)
    return df, intake_spec(df)


def audit_intake_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every intake batch on its own, in one job."""
    df, spec = _load(spark, data_dir)
    return audit(df, spec, by=["batch_id"], carry=["source_name"])


def audit_by_source_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit intake rows grouped by exact source file name."""
    df, spec = _load(spark, data_dir)
    return audit(df, spec, by=["source_name"])


def audit_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit intake rows per customer account; null accounts form one group."""
    df, spec = _load(spark, data_dir)
    return audit(df, spec, by=["account_ref"])


def profile_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile and numeric statistics of every column, per batch."""
    df, spec = _load(spark, data_dir)
    by = ["batch_id"]
    counts = profile.column_profile(df, spec, by)
    stats = profile.numeric_profile(df, spec, by).withColumnRenamed(
        "__ord", "ordinal")
    out = null_safe_join(counts, stats, [*by, "ordinal"], how="left")
    return out.select("batch_id", "column_name", "non_null_count", "null_count",
                      "unique_count", "mean", "std", "min", "max", "median")


def histograms_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histograms of each numeric column, per batch."""
    df, spec = _load(spark, data_dir)
    return profile.histograms(df, spec, by=["batch_id"])


def outliers_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences and outlier counts per batch and numeric column (n > 3)."""
    df, spec = _load(spark, data_dir)
    by = ["batch_id"]
    values = detect.numeric_values(df, spec, by)
    fences = detect.fences(values, by)
    counts = detect.outlier_counts(values, fences.where(F.col("n") > 3), by)
    name = F.element_at(F.array(*[F.lit(c) for c in spec.columns]),
                        F.col("__ord") + 1)
    return counts.select(
        "batch_id", name.alias("column_name"), F.col("n").cast("bigint").alias("n"),
        "q1", "q3", "lower_fence", "upper_fence",
        F.col("issue_count").cast("bigint").alias("issue_count"),
        detect.pct(F.col("issue_count"), F.col("n")).alias("percentage"))


def report_batches(spark: SparkSession, data_dir: str, store_path: str) -> DataFrame:
    """Append one audit report per intake batch to the report store.

    Report ids are derived from the batch, so after a stop a rerun appends
    only the batches not yet reported.
    """
    df, spec = _load(spark, data_dir)
    parts = audit_parts(df, spec, by=["batch_id"], carry=["source_name"])
    reports = build_reports(parts, df, F.col("source_name"))
    return append_reports(spark, reports, store_path)
