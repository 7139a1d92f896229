"""Audit jobs over the intake table (``intake_rows``).

The nine data columns run from ``account_ref`` to ``code``; the lineage
columns ``batch_id``, ``line_no`` and ``source_name`` are never audited, and
load order is (``batch_id``, ``line_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.operators import detect, evidence, profile
from tablesift.operators.audit import audit, audit_parts
from tablesift.operators.order import number_rows
from tablesift.operators.report import append_reports, build_reports
from tablesift.session import join_path
from tablesift.sources.tables import INTAKE_ORDER, intake, intake_spec

ISSUE_COLUMNS = ["kind", "column_name", "ordinal", "issue_count", "percentage"]


def _load(spark: SparkSession, data_dir: str):
    df = intake(spark, data_dir)
    return df, intake_spec(df)


def _columns_frame(spark: SparkSession, spec, columns) -> DataFrame:
    """A small frame listing the given columns with their ordinals."""
    return spark.createDataFrame(
        [(spec.ordinal(c), c) for c in columns], "__ord int, column_name string")


def number_intake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every intake row a stable 0-based position in load order."""
    df = intake(spark, data_dir).select(*INTAKE_ORDER)
    return number_rows(df, list(INTAKE_ORDER)).select(
        "row_id", *INTAKE_ORDER)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells (null, or NaN in amount) per data column and their share."""
    df, spec = _load(spark, data_dir)
    base = detect.base_counts(df, spec)
    return detect.missing_issues(base, spec).select(*ISSUE_COLUMNS)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated quartiles and 1.5 IQR fences of each numeric column."""
    df, spec = _load(spark, data_dir)
    fences = detect.fences(detect.numeric_values(df, spec))
    cols = _columns_frame(spark, spec, spec.numeric)
    out = cols.join(fences, on="__ord", how="left")
    return out.orderBy("__ord").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "q1", "q3", "lower_fence", "upper_fence")


def outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values strictly outside the fences, per numeric column with n > 3."""
    df, spec = _load(spark, data_dir)
    values = detect.numeric_values(df, spec)
    counts = detect.outlier_counts(values, detect.fences(values))
    return detect.outlier_issues(counts, spec).select(*ISSUE_COLUMNS)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating another row on all data columns, and their share."""
    df, spec = _load(spark, data_dir)
    sets = df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("__copies"))
    totals = sets.agg(F.sum("__copies").alias("__n"),
                      F.sum(F.col("__copies") - 1).alias("__d"))
    return totals.select(
        F.coalesce(F.col("__d"), F.lit(0)).cast("bigint").alias("total_duplicates"),
        detect.pct(F.coalesce(F.col("__d"), F.lit(0)), F.col("__n")).alias(
            "percentage"))


def mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell columns whose non-null cells hold more than one stored kind."""
    df, spec = _load(spark, data_dir)
    kinds = detect.kind_counts(df, spec, order=list(INTAKE_ORDER))
    return detect.mixed_type_issues(kinds, spec).select(*ISSUE_COLUMNS, "kinds")


def whitespace_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values that stripping white space at both ends would change."""
    df, spec = _load(spark, data_dir)
    base = detect.base_counts(df, spec)
    return detect.whitespace_issues(base, spec).select(*ISSUE_COLUMNS)


def audit_intake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole intake table: issue totals, score, grade, headlines."""
    df, spec = _load(spark, data_dir)
    return audit(df, spec)


def missing_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five missing positions of each data column in load order."""
    df, spec = _load(spark, data_dir)
    return evidence.missing_examples(df, spec, list(INTAKE_ORDER))


def outlier_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five outlying values of each numeric column in load order."""
    df, spec = _load(spark, data_dir)
    fences = detect.fences(detect.numeric_values(df, spec))
    return evidence.outlier_examples(df, spec, fences, list(INTAKE_ORDER))


def duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten intake rows, in load order, that repeat an earlier row."""
    df, spec = _load(spark, data_dir)
    return evidence.duplicate_examples(df, spec, list(INTAKE_ORDER))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each set of equal intake rows with its first position and size."""
    df, spec = _load(spark, data_dir)
    return evidence.duplicate_groups(df, spec, list(INTAKE_ORDER))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null, null and distinct counts of every data column."""
    df, spec = _load(spark, data_dir)
    return profile.column_profile(df, spec)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, min, max and median of each numeric column."""
    df, spec = _load(spark, data_dir)
    stats = profile.numeric_profile(df, spec)
    cols = _columns_frame(spark, spec, spec.numeric)
    return cols.join(stats, on="__ord", how="left").select(
        "column_name", "mean", "std", "min", "max", "median")


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and missing cells over all data cells, with their shares."""
    df, spec = _load(spark, data_dir)
    base = detect.base_counts(df, spec)
    missing = sum([F.col(detect._miss(i)) for i in range(1, len(spec.columns))],
                  F.col(detect._miss(0)))
    cells = F.col(detect.ROWS) * len(spec.columns)
    out = base.select(cells.cast("bigint").alias("total_cells"),
                      missing.cast("bigint").alias("missing_cells"))
    return out.select(
        "total_cells",
        (F.col("total_cells") - F.col("missing_cells")).alias("valid_cells"),
        "missing_cells",
        detect.pct(F.col("total_cells") - F.col("missing_cells"),
                   F.col("total_cells"), 1).alias("valid_pct"),
        detect.pct(F.col("missing_cells"), F.col("total_cells"), 1).alias(
            "missing_pct"))


def missing_by_column(spark: SparkSession, data_dir: str,
                      limit: int = 10) -> DataFrame:
    """Missing counts of the first ten affected columns in schema order."""
    issues = missing_values(spark, data_dir)
    return issues.orderBy("ordinal").limit(limit).select(
        "ordinal", "column_name", F.col("issue_count").alias("missing_count"))


def outliers_by_column(spark: SparkSession, data_dir: str,
                       limit: int = 10) -> DataFrame:
    """Outlier percentages of the first ten affected columns in schema order."""
    issues = outliers(spark, data_dir)
    return issues.orderBy("ordinal").limit(limit).select(
        "ordinal", "column_name", "percentage")


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins per numeric column, empty bins included."""
    df, spec = _load(spark, data_dir)
    return profile.histograms(df, spec)


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four issue totals behind the intake table's score."""
    df, spec = _load(spark, data_dir)
    return audit_parts(df, spec).summary().select(
        "missing_cells", "outlier_cells", "duplicate_rows", "inconsistencies")


def approx_distinct_counts(spark: SparkSession, data_dir: str,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct present values per data column.

    With a relative standard deviation of 1% the estimate stays well inside
    a 5% error, and a column without values estimates exactly 0.  Cells are
    laid out long - (column, 64-bit hash of the value) - so each column has
    one sketch in a narrow aggregate instead of nine sketches in one wide
    aggregation buffer.
    """
    df, spec = _load(spark, data_dir)
    entries = [F.struct(F.lit(i).alias("__ord"),
                        F.when(~spec.missing(c), F.xxhash64(spec.value(c))).alias("__h"))
               for i, c in enumerate(spec.columns)]
    cells = df.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")
    sketches = cells.groupBy("__ord").agg(
        F.approx_count_distinct("__h", rsd).cast("double").alias("estimate"))
    cols = _columns_frame(spark, spec, spec.columns)
    return cols.join(sketches, "__ord", "left").orderBy("__ord").select(
        "column_name", F.coalesce(F.col("estimate"), F.lit(0.0)).alias("estimate"))


APPROX_ACCURACY = 10_000


def _approx_fences(df, spec, accuracy: int) -> DataFrame:
    return detect.fences(detect.numeric_values(df, spec), exact=False,
                         accuracy=accuracy)


def approx_iqr_fences(spark: SparkSession, data_dir: str,
                      accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quartiles from a bounded-memory sketch (rank error n / accuracy)."""
    df, spec = _load(spark, data_dir)
    fences = _approx_fences(df, spec, accuracy)
    cols = _columns_frame(spark, spec, spec.numeric)
    return cols.join(fences, on="__ord", how="left").orderBy("__ord").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "q1", "q3", "lower_fence", "upper_fence")


def approx_outlier_counts(spark: SparkSession, data_dir: str,
                          accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Outliers per numeric column with fences from sketched quartiles."""
    df, spec = _load(spark, data_dir)
    fences = _approx_fences(df, spec, accuracy)
    values = detect.numeric_values(df, spec)
    counts = detect.outlier_counts(values, fences)
    name = F.element_at(F.array(*[F.lit(c) for c in spec.columns]),
                        F.col("__ord") + 1)
    return counts.where(F.col("n") > 3).select(
        name.alias("column_name"), F.col("n").cast("bigint").alias("n"),
        F.col("issue_count").cast("bigint").alias("issue_count"),
        detect.pct(F.col("issue_count"), F.col("n")).alias("percentage"))


INTAKE_SOURCE = "intake_rows"


def intake_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings of the intake audit with examples, in schema order."""
    df, spec = _load(spark, data_dir)
    parts = audit_parts(df, spec)
    issues = evidence.with_examples(parts.issues(), df, spec, parts.fences, list(INTAKE_ORDER))
    return issues.select(*ISSUE_COLUMNS, "examples").orderBy("ordinal", "kind")


def intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intake audit as one nested report record."""
    df, spec = _load(spark, data_dir)
    return build_reports(audit_parts(df, spec), df, INTAKE_SOURCE, order=INTAKE_ORDER)


def run_intake_audit(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Audit the intake table and write its outputs under ``out_dir``:
    ``summary``, ``issues``, ``profile`` and ``histogram`` tables, and the
    report appended to the ``reports`` store.  Returns the summary row."""
    df, spec = _load(spark, data_dir)
    parts = audit_parts(df, spec)
    summary = parts.summary()
    summary.write.mode("overwrite").parquet(join_path(out_dir, "summary"))
    parts.issues().write.mode("overwrite").parquet(join_path(out_dir, "issues"))
    profile.column_profile(df, spec).write.mode("overwrite").parquet(
        join_path(out_dir, "profile"))
    profile.histograms(df, spec).write.mode("overwrite").parquet(
        join_path(out_dir, "histogram"))
    append_reports(spark, build_reports(parts, df, INTAKE_SOURCE, order=INTAKE_ORDER),
                   join_path(out_dir, "reports"))
    return spark.read.parquet(join_path(out_dir, "summary"))
