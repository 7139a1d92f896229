"""Audit reports: one nested record per audited table or group.

A report carries an id, the source name, a creation time, the headline
numbers, the findings (``issues``), the column profile and the duplicate
summary.  Ids and times are fixed once per run on the driver and inlined as
literals, so recomputing a report never changes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.operators import detect, evidence, profile
from tablesift.operators.audit import SUMMARY_COLUMNS, AuditParts
from tablesift.session import join_path, list_names, null_safe_join

# Namespace of report ids derived from a source name and a group key.
REPORT_NAMESPACE = uuid.UUID("6f1c3a52-2b7e-4c55-9a3e-1f0d4b8e7a10")


def run_time() -> dt.datetime:
    """The creation time of this run's reports, in UTC without zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def report_id(source: Column, *keys: Column) -> Column:
    """A stable id per source and keys: the same ones give the same id."""
    text = F.concat_ws("\u0001", source, *[k.cast("string") for k in keys])
    digest = F.sha2(F.concat(F.lit(str(REPORT_NAMESPACE)), text), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                       F.substring(digest, 21, 12))


def build_reports(parts: AuditParts, df: DataFrame, source: Column | str,
                  created_at: dt.datetime | None = None,
                  order: Sequence[str] = ()) -> DataFrame:
    """One nested report per ``parts.by`` group of ``df``.

    ``source`` names where the rows came from: a literal name, or a column
    that is constant within each group (such as a batch's file name).  With the
    columns that give the load ``order``, the report of a whole table also has
    examples of its findings and the positions of the first repeated rows.
    """
    by = list(parts.by)
    created = created_at or run_time()
    summary = parts.summary()
    issues = parts.issues()
    shown = bool(order) and not by
    if shown:
        issues = evidence.with_examples(issues, df, parts.spec, parts.fences, order)
    columns = profile.column_profile(df, parts.spec, by)
    numbers = profile.numeric_profile(df, parts.spec, by).withColumnRenamed(
        "__ord", "ordinal")
    prof = null_safe_join(columns, numbers, [*by, "ordinal"], how="left")

    issue_arr = issues.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(
        F.col("ordinal"), F.col("kind"), F.col("column_name"),
        F.col("issue_count"), F.col("percentage"),
        *(["examples"] if shown else [])))).alias("issues"))
    prof_arr = prof.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(
        "ordinal", "column_name", "dtype", "non_null_count", "null_count",
        "unique_count", "mean", "std", "min", "max", "median"))).alias("profile"))

    # The three pieces are per-group rows; a union and one small aggregate
    # puts them side by side without joining (and treats a null group key
    # as one group).
    merged = summary.unionByName(issue_arr, allowMissingColumns=True).unionByName(
        prof_arr, allowMissingColumns=True)
    if shown:
        repeats = evidence.duplicate_examples(df, parts.spec, order)
        merged = merged.unionByName(repeats.agg(F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.struct(*order).alias("at")))),
            lambda e: e["at"]).alias("positions")), allowMissingColumns=True)
    fields = [c for c in merged.columns if c not in by]
    out = merged.groupBy(*by).agg(*[F.first(c, ignorenulls=True).alias(c)
                                    for c in fields])
    src = F.lit(source) if isinstance(source, str) else source
    # A group's report is written once; a whole table is audited again and again,
    # so its report is told apart by the run's time.
    keys = [F.col(b) for b in by] or [F.lit(created.isoformat())]
    return out.select(
        report_id(src, *keys).alias("id"), src.alias("source"),
        F.lit(created).cast("timestamp_ntz").alias("created_at"),
        *by, *SUMMARY_COLUMNS,
        F.coalesce(F.col("issues"), F.array()).alias("issues"),
        F.col("profile"),
        F.struct(F.col("duplicate_rows").alias("total"),
                 detect.pct(F.col("duplicate_rows"), F.col("total_rows")).alias("percentage"),
                 *(["positions"] if shown else [])).alias("duplicates"))


def reported_ids(spark: SparkSession, store_path: str) -> DataFrame | None:
    """Ids already in a report store written by ``append_reports``."""
    if not any(n.startswith("run=") for n in list_names(spark, store_path)):
        return None
    return spark.read.schema("id string").json(store_path)


def append_reports(spark: SparkSession, reports: DataFrame, store_path: str,
                   run: str | None = None) -> DataFrame:
    """Append reports whose id is not yet stored, as JSON, in a new folder.

    Report ids are stable per source and group, so after a stop a rerun
    writes only the reports that are still missing.
    """
    done = reported_ids(spark, store_path)
    fresh = reports if done is None else reports.join(done, "id", "left_anti")
    target = join_path(store_path, f"run={run or uuid.uuid4().hex}")
    fresh.write.mode("errorifexists").json(target)
    return spark.read.json(target)




class ReportNotStored(LookupError):
    """No report with the requested id is in the store."""


def read_report(spark: SparkSession, store_path: str, report_id: str) -> DataFrame:
    """One report from a store written by ``append_reports``; an unknown id
    raises ``ReportNotStored``."""
    if not any(n.startswith("run=") for n in list_names(spark, store_path)):
        raise ReportNotStored(report_id)
    found = spark.read.json(store_path).where(F.col("id") == F.lit(report_id))
    if found.limit(1).count() == 0:
        raise ReportNotStored(report_id)
    return found
