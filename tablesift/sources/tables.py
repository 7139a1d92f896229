"""Named Parquet tables in a data folder, and the intake table's layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesift.operators.spec import AuditSpec
from tablesift.session import join_path

# Lineage columns of an intake row: which upload it came from and where.
INTAKE_LINEAGE = ("batch_id", "line_no", "source_name")
# The audited data columns of an intake row, in schema order.
INTAKE_DATA = (
    "account_ref", "amount", "quantity", "status", "region_code", "contact",
    "ordered_at", "is_priority", "code",
)
# Load order of intake rows.
INTAKE_ORDER = ("batch_id", "line_no")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_rows")


def intake_spec(df: DataFrame) -> AuditSpec:
    return AuditSpec.from_schema(df.schema, INTAKE_DATA)
