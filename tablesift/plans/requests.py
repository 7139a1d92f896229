"""Jobs over cleaning requests against intake batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesift.operators.batch_clean import clean_groups
from tablesift.operators.change_text import change_text
from tablesift.operators.spec import AuditSpec
from tablesift.session import join_path, materialize
from tablesift.sources import requests as rq
from tablesift.sources.csv_export import WRITE_OPTIONS, as_text
from tablesift.sources.tables import INTAKE_LINEAGE, intake, intake_spec, read_table

PREVIEW_ROWS = 20


def _parsed(spark: SparkSession, data_dir: str):
    df = intake(spark, data_dir)
    spec = intake_spec(df)
    # The options are parsed once for all that is read from them.
    parsed = materialize(rq.parse_requests(read_table(spark, data_dir, "clean_requests")))
    steps = rq.step_rows(parsed, spec.columns, spec.numeric, spec.padded_checked)
    return df, spec, parsed, steps


def plan_step_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request step that cannot run, with the reason."""
    df, spec, parsed, steps = _parsed(spark, data_dir)
    null_s = F.lit(None).cast("string")
    unparsable = parsed.where(~F.col("ok")).select(
        "request_id", "batch_id", F.lit(None).cast("int").alias("position"),
        null_s.alias("column_name"), null_s.alias("action"),
        F.lit("unparsable").alias("reason"))
    batches = df.select("batch_id").distinct()
    unknown = parsed.join(batches, "batch_id", "left_anti").select(
        "request_id", "batch_id", F.lit(None).cast("int").alias("position"),
        null_s.alias("column_name"), null_s.alias("action"),
        F.lit("unknown_batch").alias("reason"))
    bad_steps = steps.where(F.col("reason").isNotNull()).select(
        "request_id", "batch_id", "position", "column_name", "action", "reason")
    return unparsable.unionByName(unknown).unionByName(bad_steps)


def _run(spark: SparkSession, data_dir: str):
    df, spec, parsed, steps = _parsed(spark, data_dir)
    return _cleaned(df, spec, rq.latest_plans(parsed, steps))


def _cleaned(df: DataFrame, spec: AuditSpec, plans: DataFrame):
    return clean_groups(df, spec, plans, key="batch_id", order=["line_no"])


def clean_intake_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch after its latest cleaning request, step by step."""
    return _run(spark, data_dir).data


def clean_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each executed step of each batch's plan changed."""
    return _run(spark, data_dir).changes


def batch_cleaning_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each batch's cleaning request did: a sentence per executed step, row
    counts, and the first cleaned rows."""
    df, spec, parsed, steps = _parsed(spark, data_dir)
    plans = materialize(rq.latest_plans(parsed, steps))
    result = _cleaned(df, spec, plans)
    cleaned = materialize(result.data.join(plans.select("batch_id"), "batch_id", "left_semi"))
    before = df.groupBy("batch_id").agg(F.count("*").alias("original_rows"))
    after = cleaned.groupBy("batch_id").agg(F.count("*").alias("cleaned_rows"))
    told = result.steps.groupBy("batch_id").agg(F.array_sort(F.collect_list(
        F.struct("step", change_text().alias("text"))))["text"].alias("changes_made"))
    # Every task keeps only its own first rows of a batch before they are shuffled.
    place = F.row_number().over(Window.partitionBy("batch_id").orderBy("line_no"))
    shown = (cleaned.withColumn("place", place).where(F.col("place") <= PREVIEW_ROWS)
             .groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct(
                 "place", F.struct(*spec.columns).alias("row"))))["row"].alias("preview")))
    none = F.array()
    return (plans.join(before, "batch_id").join(after, "batch_id", "left")
            .join(told, "batch_id", "left").join(shown, "batch_id", "left")
            .select("batch_id", "request_id", F.coalesce("changes_made", none).alias("changes_made"),
                    "original_rows", F.coalesce("cleaned_rows", F.lit(0)).alias("cleaned_rows"),
                    F.coalesce("preview", none).alias("preview")))


def write_cleaned_batches(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Run the requests and write under ``out_dir``: ``batches`` (each cleaned
    batch as CSV with a header, one folder per batch, lineage columns
    dropped), ``changes`` (the change log), ``quarantine`` (requests whose
    options do not parse) and ``warnings`` (every step that was skipped).
    ``intake_rows`` itself is only read."""
    result = _run(spark, data_dir)
    data = result.data.drop(*[c for c in INTAKE_LINEAGE if c != "batch_id"])
    write_csv_partitioned(data, join_path(out_dir, "batches"))
    result.changes.write.mode("errorifexists").parquet(join_path(out_dir, "changes"))
    _, _, parsed, _ = _parsed(spark, data_dir)
    parsed.where(~F.col("ok")).select(
        "request_id", "batch_id", "submitted_at", "options").write.mode(
        "errorifexists").parquet(join_path(out_dir, "quarantine"))
    plan_step_warnings(spark, data_dir).write.mode("errorifexists").parquet(
        join_path(out_dir, "warnings"))


def write_csv_partitioned(df: DataFrame, path: str) -> None:
    """CSV files with a header, one folder per batch."""
    as_text(df).write.partitionBy("batch_id").options(**WRITE_OPTIONS).csv(path)


