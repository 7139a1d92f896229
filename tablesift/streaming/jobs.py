"""Streaming jobs and the readers of their results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesift.functions.text import is_padded, strip_ws
from tablesift.operators import advice
from tablesift.session import checkpoint_dir, join_path, list_names
from tablesift.sources.reports import STORE_COLUMNS, latest_reports, merge_into_store
from tablesift.sources.tables import INTAKE_DATA, INTAKE_ORDER, intake_spec


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A named Parquet table read as a stream of its files.

    The table may be one file or a folder of files; a one-character glob
    makes the stream source list it either way.
    """
    path = join_path(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    pattern = path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(schema).options(**limit)
            .parquet(pattern))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now stream has processed all its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _epoch_writer(out_dir: str):
    """foreachBatch sink: each micro-batch replaces its own folder, so a
    replay after a restart rewrites the same rows instead of adding them."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(out_dir, f"epoch={epoch_id}"))
    return write


def _has_epochs(spark: SparkSession, out_dir: str) -> bool:
    return any(n.startswith("epoch=") for n in list_names(spark, out_dir))


def _read_epochs(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    if not _has_epochs(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out_dir)


# --- per-batch running counts -------------------------------------------

def intake_counts_stream(spark: SparkSession, data_dir: str, checkpoint: str,
                         out_dir: str) -> StreamingQuery:
    """Running per-batch counts of rows, missing cells and padded values."""
    rows = table_stream(spark, data_dir, "intake_rows")
    spec = intake_spec(rows)
    missing = sum([F.when(spec.missing(c), 1).otherwise(0) for c in spec.columns[1:]],
                  F.when(spec.missing(spec.columns[0]), 1).otherwise(0))
    padded = sum([F.when(is_padded(spec.text_of(c)), 1).otherwise(0)
                  for c in spec.padded_checked[1:]],
                 F.when(is_padded(spec.text_of(spec.padded_checked[0])), 1).otherwise(0))
    counts = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(missing).cast("bigint").alias("missing_cells"),
        F.sum(padded).cast("bigint").alias("padded_values"))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(_epoch_writer(out_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def intake_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest counts per batch: the row from the newest micro-batch."""
    out = _read_epochs(spark, out_dir, "batch_id bigint, rows bigint, "
                       "missing_cells bigint, padded_values bigint, epoch int")
    best = out.groupBy("batch_id").agg(F.max(F.struct(
        "epoch", "rows", "missing_cells", "padded_values")).alias("b"))
    return best.select("batch_id", "b.rows", "b.missing_cells", "b.padded_values")


# --- deduplication ------------------------------------------------------

def dedup_stream(spark: SparkSession, data_dir: str, checkpoint: str,
                 out_dir: str) -> StreamingQuery:
    """Keep the first row (in load order) of each set of equal data rows.

    State holds, per set of equal data values, the earliest row seen so far;
    a copy that arrives before the row it repeats is replaced when that row
    arrives.  No forgetting window applies.
    """
    rows = table_stream(spark, data_dir, "intake_rows")
    spec = intake_spec(rows)
    rest = [c for c in rows.columns if c not in spec.columns and c not in INTAKE_ORDER]
    first = rows.groupBy(*spec.columns).agg(
        F.min(F.struct(*INTAKE_ORDER, *rest)).alias("__keep"))
    return (first.writeStream.outputMode("update")
            .foreachBatch(_epoch_writer(out_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def dedup_result(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    out = spark.read.parquet(out_dir)
    best = out.groupBy(*INTAKE_DATA).agg(F.min("__keep").alias("__keep"))
    return best.select(*[F.col(f"__keep.{c}").alias(c) if c not in INTAKE_DATA
                         else F.col(c) for c in columns])


# --- row-local cleaning -------------------------------------------------

STREAM_STRIP = ("status", "region_code", "contact")


def clean_stream(spark: SparkSession, data_dir: str, checkpoint: str,
                 out_dir: str) -> StreamingQuery:
    """Drop rows without amount and strip padded text, as rows arrive."""
    rows = table_stream(spark, data_dir, "intake_rows")
    spec = intake_spec(rows)
    kept = rows.where(~spec.missing("amount"))
    cleaned = kept.select(*[strip_ws(F.col(c)).alias(c) if c in STREAM_STRIP
                            else F.col(c) for c in rows.columns])
    return (cleaned.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", out_dir)
            .trigger(availableNow=True).start())


# --- model replies ------------------------------------------------------

def replies_stream(spark: SparkSession, data_dir: str, checkpoint: str,
                   out_dir: str) -> StreamingQuery:
    replies = table_stream(spark, data_dir, "model_replies")
    parsed = advice.parse_replies(replies.select("reply_id", "report_id", "reply"))
    return (parsed.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", out_dir)
            .trigger(availableNow=True).start())


# --- report store -------------------------------------------------------

def merge_reports_stream(spark: SparkSession, data_dir: str, checkpoint: str,
                         store_dir: str) -> StreamingQuery:
    """Upsert exported reports into the versioned report store."""
    reports = table_stream(spark, data_dir, "audit_reports")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_into_store(batch.sparkSession, latest_reports(batch.select(*STORE_COLUMNS)),
                         store_dir)

    return (reports.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# --- uploads ------------------------------------------------------------

def audit_uploads_stream(spark: SparkSession, data_dir: str, checkpoint: str,
                         out_dir: str) -> StreamingQuery:
    """Audit uploads as they arrive; one report per accepted file.

    Each micro-batch audits its files (workbook cells come from the
    ``sheet_cells`` table), leaves out files already reported by earlier
    batches, writes the reports as JSON and the rejected files with their
    reason to a quarantine folder.
    """
    from tablesift.plans.uploads import audit_upload_batch, screen_uploads, upload_acceptance_of

    files = table_stream(spark, data_dir, "upload_files")
    reports_dir = join_path(out_dir, "reports")
    quarantine_dir = join_path(out_dir, "quarantine")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        screened = screen_uploads(session, data_dir, batch, reused=True)
        audits = audit_upload_batch(session, data_dir, batch, screened)
        earlier = reported_files(session, reports_dir)
        if earlier is not None:
            audits = audits.join(
                earlier.where(F.col("epoch") != epoch_id).select("file_id"),
                "file_id", "left_anti")
        audits.write.mode("overwrite").json(join_path(reports_dir, f"epoch={epoch_id}"))
        rejected = upload_acceptance_of(
            session, data_dir, batch, screened).where(~F.col("accepted"))
        rejected.write.mode("overwrite").parquet(
            join_path(quarantine_dir, f"epoch={epoch_id}"))
        batch.unpersist()

    return (files.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


UPLOAD_REPORT_SCHEMA = (
    "file_id bigint, file_name string, total_rows bigint, total_columns int, "
    "missing_cells bigint, outlier_cells bigint, duplicate_rows bigint, "
    "inconsistencies int, total_issues bigint, clean_columns int, "
    "quality_score double, grade string"
)


def reported_files(spark: SparkSession, reports_dir: str) -> DataFrame | None:
    """Upload reports written so far, with the micro-batch that wrote them."""
    if not _has_epochs(spark, reports_dir):
        return None
    return spark.read.schema(UPLOAD_REPORT_SCHEMA + ", epoch int").json(reports_dir)


def upload_reports_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upload reports written by ``audit_uploads_stream``."""
    done = reported_files(spark, join_path(out_dir, "reports"))
    if done is None:
        return spark.createDataFrame([], UPLOAD_REPORT_SCHEMA)
    return done.drop("epoch")


def new_run_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh checkpoint and output folders under the shared checkpoint folder."""
    base = join_path(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex}")
    return join_path(base, "checkpoint"), join_path(base, "out")



