"""Audits of other tables as they are: every column audited, numeric columns
checked for outliers, text columns for padding, all columns for duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesift.operators.audit import audit
from tablesift.operators.spec import AuditSpec
from tablesift.sources.tables import read_table


def audit_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Headline audit of the named table over all of its columns."""
    df = read_table(spark, data_dir, name)
    return audit(df, AuditSpec.from_schema(df.schema))


def audit_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the events table: missing values, outliers, duplicates, padding."""
    return audit_table(spark, data_dir, "events")


def audit_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the documents table: missing values, length outliers, repeats."""
    return audit_table(spark, data_dir, "documents")
