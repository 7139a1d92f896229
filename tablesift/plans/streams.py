"""Streaming jobs run to the end of their input, returning the final table.

Each call uses fresh checkpoint and output folders under the session's
shared checkpoint folder; the functions in ``tablesift.streaming.jobs``
take explicit folders for long-running use and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesift.sources.reports import read_store
from tablesift.streaming import jobs


def stream_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch running counts of rows, missing cells and padded values."""
    ckpt, out = jobs.new_run_folders(spark, "intake-counts")
    jobs.run_to_end(jobs.intake_counts_stream(spark, data_dir, ckpt, out))
    return jobs.intake_counts_result(spark, out)


def stream_dedup_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake rows without repeats, the first of each set kept."""
    ckpt, out = jobs.new_run_folders(spark, "dedup-intake")
    columns = spark.read.parquet(f"{data_dir}/intake_rows.parquet").columns
    jobs.run_to_end(jobs.dedup_stream(spark, data_dir, ckpt, out))
    return jobs.dedup_result(spark, out, columns)


def stream_clean_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake rows with amount, padded text stripped, cleaned on arrival."""
    ckpt, out = jobs.new_run_folders(spark, "clean-intake")
    jobs.run_to_end(jobs.clean_stream(spark, data_dir, ckpt, out))
    return spark.read.parquet(out)


def stream_parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model replies parsed as they arrive."""
    ckpt, out = jobs.new_run_folders(spark, "parse-replies")
    jobs.run_to_end(jobs.replies_stream(spark, data_dir, ckpt, out))
    return spark.read.parquet(out)


def stream_merge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report store after upserting every exported report."""
    ckpt, out = jobs.new_run_folders(spark, "merge-reports")
    jobs.run_to_end(jobs.merge_reports_stream(spark, data_dir, ckpt, out))
    store = read_store(spark, out)
    if store is None:
        return spark.createDataFrame(
            [], "report_id string, source_name string, created_at timestamp_ntz, "
                "report string")
    return store


def stream_audit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per accepted upload, audited as uploads arrive."""
    ckpt, out = jobs.new_run_folders(spark, "audit-uploads")
    jobs.run_to_end(jobs.audit_uploads_stream(spark, data_dir, ckpt, out))
    return jobs.upload_reports_result(spark, out)
