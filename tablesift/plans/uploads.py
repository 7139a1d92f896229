"""Jobs over uploaded files: acceptance, CSV and workbook ingest, lexical
type checks and per-file audits."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.functions.lexical import lexical_kind, only_numeric_kinds
from tablesift.operators.cell_audit import audit_cells, cell_issues, cell_profile
from tablesift.operators.cell_clean import clean_cells
from tablesift.operators.cell_report import cell_reports, report_documents
from tablesift.operators.detect import pct as detect_pct
from tablesift.operators.report import run_time
from tablesift.session import join_path, list_names, materialize
from tablesift.sources import uploads as up
from tablesift.sources.csv_export import write_cell_tables
from tablesift.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "upload_files"),
            read_table(spark, data_dir, "sheet_cells"))


def upload_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every uploaded file, with the reason."""
    files, cells = _tables(spark, data_dir)
    return up.acceptance(files, cells).select(
        "file_id", "file_name", "accepted", "reason")


@dataclass(frozen=True)
class Screened:
    """Split uploads with their reason for rejection, and their workbook cells."""

    uploads: DataFrame
    sheet: DataFrame


def screen_uploads(spark: SparkSession, data_dir: str, files: DataFrame,
                   reused: bool = False) -> Screened:
    """Split and judge the given upload_files rows.  The workbook cells are stored, as
    they are read for the judgement and for each part of the cell table.  So are the
    split uploads if they are ``reused``; no body is then split twice."""
    _, sheet = _tables(spark, data_dir)
    sheet = materialize(sheet.join(files.select("file_id"), "file_id", "left_semi"))
    uploads = up.with_reason(up.split_uploads(files), sheet)
    return Screened(materialize(uploads) if reused else uploads, sheet)


def upload_acceptance_of(spark: SparkSession, data_dir: str, files: DataFrame,
                         screened: Screened | None = None) -> DataFrame:
    """Acceptance of the given upload_files rows, which may be ``screened`` already."""
    screened = screened or screen_uploads(spark, data_dir, files)
    return up.acceptance(files, screened.sheet, screened.uploads)


def accepted_csv_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bodies of the accepted CSV uploads (each body parsed once)."""
    files, cells = _tables(spark, data_dir)
    screened = up.with_reason(up.split_uploads(files), cells)
    return screened.where(F.col("accepted") & (F.col("format") == "csv"))


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cells of every accepted CSV upload."""
    return up.csv_cells(accepted_csv_split(spark, data_dir))


def accepted_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    files, cells = _tables(spark, data_dir)
    books = files.where(up.file_format(F.col("file_name")) == "xlsx").select("file_id")
    with_data = up.workbook_cells(cells).where(F.col("row_index") > 0).select(
        "file_id").distinct()
    return cells.join(books.join(with_data, "file_id", "left_semi"), "file_id",
                      "left_semi")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long typed cells of the first sheet of every accepted workbook."""
    return up.sheet_cells_table(accepted_workbook_cells(spark, data_dir))


def lexical_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of CSV uploads whose values spell more than one type."""
    cells = ingest_csv_uploads(spark, data_dir).where(
        (F.col("dtype") == "object") & F.col("value").isNotNull())
    kinds = cells.groupBy("file_id", "ordinal", "column_name",
                          lexical_kind(F.col("value")).alias("__kind")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("row_id").alias("__first"))
    per_col = kinds.groupBy("file_id", "ordinal", "column_name").agg(
        F.count(F.lit(1)).alias("issue_count"), F.sum("__n").alias("__total"),
        F.max("__n").alias("__top"),
        F.transform(F.array_sort(F.collect_list(F.struct("__first", "__kind"))),
                    lambda e: e["__kind"]).alias("kinds"))
    return per_col.where((F.col("issue_count") > 1)
                         & ~only_numeric_kinds(F.col("kinds"))).select(
        "file_id", "column_name", F.col("issue_count").cast("bigint"),
        detect_pct(F.col("__total") - F.col("__top"), F.col("__total")).alias("percentage"),
        "kinds")


def audit_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every accepted upload as its own table, one row per file."""
    files, _ = _tables(spark, data_dir)
    return audit_upload_batch(spark, data_dir, files)


def upload_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding of every accepted upload, per column and with examples."""
    files, _ = _tables(spark, data_dir)
    return cell_issues(accepted_cells(spark, data_dir, files))


def upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, counts and numeric statistics of every column of every accepted
    upload."""
    files, _ = _tables(spark, data_dir)
    return cell_profile(accepted_cells(spark, data_dir, files))


def upload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full audit report of every accepted upload: score, findings with
    examples, duplicates and column statistics."""
    files, _ = _tables(spark, data_dir)
    reports = cell_reports(accepted_cells(spark, data_dir, files))
    names = files.select("file_id", F.col("file_name").alias("filename"))
    return names.join(reports, "file_id")


def write_upload_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every upload's report as a JSON document into the table
    ``audit_reports`` under ``out_dir``, which the report jobs read."""
    documents = report_documents(upload_reports(spark, data_dir), "file_id", run_time())
    documents.write.mode("errorifexists").parquet(join_path(out_dir, "audit_reports.parquet"))


def clean_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted upload cleaned as its own table: missing numbers filled with
    the column's median, text stripped, repeated rows dropped."""
    return _cleaned_uploads(spark, data_dir).select(
        "file_id", "row_id", "ordinal", "column_name", F.col("num").alias("number"),
        F.when(~F.col("numeric"), F.col("value")).alias("text"))


def write_cleaned_uploads(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every cleaned upload under ``out_dir`` as a CSV file with its own
    header, in a folder named by its file_id.  The uploads are only read."""
    # Whole numbers keep their digits, which a double may not hold.
    text = F.when(F.col("dtype") == "int64", F.col("value")).when(
        F.col("numeric"), F.col("num").cast("string")).otherwise(F.col("value"))
    write_cell_tables(_cleaned_uploads(spark, data_dir).withColumn("text", text), out_dir)


def _cleaned_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    files, _ = _tables(spark, data_dir)
    return clean_cells(accepted_cells(spark, data_dir, files))


def accepted_cells(spark: SparkSession, data_dir: str, files: DataFrame,
                   screened: Screened | None = None) -> DataFrame:
    """Cells of the accepted uploads among ``files``, CSV and workbook alike."""
    screened = screened or screen_uploads(spark, data_dir, files)
    accepted = screened.uploads.where(F.col("accepted"))
    csv_cells = up.csv_cells(accepted.where(F.col("format") == "csv"))
    books = accepted.where(F.col("format") == "xlsx").select("file_id")
    book_cells = up.sheet_cells_table(screened.sheet.join(books, "file_id", "left_semi"))
    return up.csv_audit_cells(csv_cells).unionByName(up.workbook_audit_cells(book_cells))


def audit_upload_batch(spark: SparkSession, data_dir: str, files: DataFrame,
                       screened: Screened | None = None) -> DataFrame:
    """Audit the accepted uploads among ``files`` (rows of upload_files), which may be
    ``screened`` already."""
    audits = audit_cells(accepted_cells(spark, data_dir, files, screened))
    names = files.select("file_id", "file_name")
    return audits.join(names, "file_id").select(
        "file_id", "file_name", *[c for c in audits.columns if c != "file_id"])


def run_upload_intake(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Ingest uploads and write under ``out_dir``: ``quarantine`` (rejected
    files with their reason), ``csv_cells`` and ``workbook_cells`` (typed long
    tables, one folder per file), and ``reports`` (one JSON audit report per
    accepted file; files already reported there are skipped)."""
    files, cells = _tables(spark, data_dir)
    screened = up.with_reason(up.split_uploads(files), cells)
    screened.where(~F.col("accepted")).select(
        "file_id", "file_name", "reason").write.mode("overwrite").parquet(
        join_path(out_dir, "quarantine"))
    up.csv_cells(screened.where(F.col("accepted") & (F.col("format") == "csv"))
                 ).write.mode("overwrite").partitionBy("file_id").parquet(
        join_path(out_dir, "csv_cells"))
    ingest_workbooks(spark, data_dir).write.mode("overwrite").partitionBy(
        "file_id").parquet(join_path(out_dir, "workbook_cells"))
    reports_dir = join_path(out_dir, "reports")
    audits = audit_uploaded_files(spark, data_dir)
    if any(n.startswith("run=") for n in list_names(spark, reports_dir)):
        done = spark.read.schema("file_id bigint").json(reports_dir)
        audits = audits.join(done, "file_id", "left_anti")
    audits.write.mode("errorifexists").json(
        join_path(reports_dir, f"run={uuid.uuid4().hex}"))
