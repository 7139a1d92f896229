"""Stored audit reports: parsing, collapsing repeats, and a versioned store.

Reports arrive as JSON text.  Only the fields jobs need are parsed, with a
fixed schema; column statistics and charts are never read.  A report that
is not a JSON object does not parse and is skipped by the jobs that read
its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.session import join_path, list_names, path_exists

FINDING = "struct<column:string, count:bigint, percentage:double, examples:array<string>>"
REPORT_SCHEMA = (
    "id string, filename string, total_rows bigint, total_columns int, "
    "quality_score double, "
    f"missing_values array<{FINDING}>, outliers array<{FINDING}>, "
    f"inconsistencies array<{FINDING}>, "
    "duplicates struct<total_duplicates:bigint, percentage:double, "
    "duplicate_row_indices:array<bigint>>, "
    "timestamp string"
)
STORE_COLUMNS = ["report_id", "source_name", "created_at", "report"]


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object and nothing else.

    The text is read as the first of two elements of an array.  The second holds
    the text's own digest, which the text cannot contain, so the text can neither
    close the array itself nor add elements.  White space around the object and
    repeated keys are fine.
    """
    end = F.md5(text)
    array = F.concat(F.lit("["), text, F.lit(',{"end":"'), end, F.lit('"}]'))
    parts = F.from_json(array, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(parts) == 2) & parts[0].isNotNull() & (parts[1]["end"] == end),
                      F.lit(False))


def parse_reports(df: DataFrame, column: str = "report") -> DataFrame:
    """Keep the reports that parse, adding their fields as ``parsed``."""
    return df.where(is_json_object(F.col(column))).withColumn(
        "parsed", F.from_json(F.col(column), REPORT_SCHEMA))


def latest_reports(df: DataFrame) -> DataFrame:
    """One row per report id: the latest ``created_at``; on a tie the largest
    report text.  Identical repeated rows collapse into one.

    ``max`` over a struct aggregates partially before the shuffle, so many
    copies of one id never gather in one task.
    """
    best = df.groupBy("report_id").agg(F.max(F.struct(
        "created_at", "report", "source_name")).alias("__b"))
    return best.select("report_id", "__b.source_name", "__b.created_at",
                       "__b.report")


def _versions(spark: SparkSession, store_path: str) -> list[int]:
    """Complete versions of a store (folders with Spark's success marker)."""
    out = []
    for name in list_names(spark, store_path):
        if name.startswith("version=") and path_exists(
                spark, join_path(store_path, name, "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_store(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The newest complete version of a report store, or None if empty."""
    versions = _versions(spark, store_path)
    if not versions:
        return None
    return spark.read.parquet(join_path(store_path, f"version={versions[-1]}"))


def merge_into_store(spark: SparkSession, incoming: DataFrame,
                     store_path: str) -> DataFrame:
    """Upsert reports into the store kept at ``store_path``.

    The merged store (old rows plus new, latest version of each id) is
    written as a new version folder; readers take the newest complete one,
    so a merge stopped half-way leaves the store as it was and a rerun, or
    merging the same input twice, yields the same store.
    """
    current = read_store(spark, store_path)
    rows = incoming.select(*STORE_COLUMNS)
    if current is not None:
        rows = current.select(*STORE_COLUMNS).unionByName(rows)
    merged = latest_reports(rows)
    versions = _versions(spark, store_path)
    target = join_path(store_path, f"version={(versions[-1] + 1) if versions else 1}")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
