"""Whole audits: the issue totals, score, grade and headline numbers of a
table, or of every group of a table in one job.

An audit needs four things per group: one wide aggregate (rows, missing and
padded cells), exact quartile fences with an outlier count, a duplicate count
over all audited columns, and the cell-kind count.  The pieces are combined
with a union and one small aggregation instead of joins, so that a null group
key is one group and no piece is joined to another row by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.functions.scoring import grade, quality_score
from tablesift.operators import detect
from tablesift.operators.spec import AuditSpec

SUMMARY_COLUMNS = [
    "total_rows", "total_columns", "missing_cells", "outlier_cells",
    "duplicate_rows", "inconsistencies", "total_issues", "clean_columns",
    "quality_score", "grade",
]

# Columns with at most this many present values get no outlier check.
MIN_OUTLIER_VALUES = 3


@dataclass
class AuditParts:
    """The shared aggregates of one audit; every output is derived from them."""

    spec: AuditSpec
    by: tuple[str, ...]
    base: DataFrame
    fences: DataFrame | None
    outliers: DataFrame | None
    duplicates: DataFrame
    kinds: DataFrame | None
    carry: tuple[str, ...] = ()

    def issues(self) -> DataFrame:
        """All findings in the long ``issues`` shape, ordered by kind."""
        parts = [detect.missing_issues(self.base, self.spec, self.by)]
        if self.outliers is not None:
            parts.append(detect.outlier_issues(
                self.outliers, self.spec, self.by, MIN_OUTLIER_VALUES))
        if self.kinds is not None:
            parts.append(detect.mixed_type_issues(
                self.kinds, self.spec, self.by).drop("kinds"))
        parts.append(detect.whitespace_issues(self.base, self.spec, self.by))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def summary(self) -> DataFrame:
        """One row per group with the audit's headline numbers."""
        by = list(self.by)
        n_cols = len(self.spec.columns)
        miss = [F.col(detect._miss(i)) for i in range(n_cols)]
        pads = [F.col(detect._pad(self.spec.ordinal(c)))
                for c in self.spec.padded_checked]
        zero = F.lit(0).cast("bigint")

        def total(cols):
            return sum(cols[1:], cols[0]) if cols else zero

        def flagged(cols):
            return (sum([F.when(c > 0, 1).otherwise(0) for c in cols[1:]],
                        F.when(cols[0] > 0, 1).otherwise(0)) if cols else F.lit(0))

        carry = list(self.carry)
        pieces = [self.base.select(
            *by, *carry, F.col(detect.ROWS).alias("rows"),
            total(miss).cast("bigint").alias("missing"),
            flagged(miss).alias("missing_cols"),
            flagged(pads).alias("padded_cols"))]
        if self.outliers is not None:
            pieces.append(self.outliers.where(
                F.col("n") > MIN_OUTLIER_VALUES).groupBy(*by).agg(
                F.sum("issue_count").alias("outliers")))
        pieces.append(self.duplicates.select(
            *by, F.col("total_duplicates").alias("duplicates")))
        if self.kinds is not None:
            pieces.append(self.kinds.groupBy(*by).agg(
                F.count_if(F.col("n_kinds") > 1).alias("mixed_cols")))
        merged = pieces[0]
        for p in pieces[1:]:
            merged = merged.unionByName(p, allowMissingColumns=True)
        agg_cols = ["rows", "missing", "missing_cols", "padded_cols",
                    "outliers", "duplicates", "mixed_cols"]
        present = [c for c in agg_cols if c in merged.columns]
        totals = merged.groupBy(*by).agg(
            *[F.min(c).alias(c) for c in carry],
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in present])
        for c in agg_cols:
            if c not in totals.columns:
                totals = totals.withColumn(c, F.lit(0))
        c_lit = F.lit(n_cols)
        incons = (F.col("padded_cols") + F.col("mixed_cols")).cast("int")
        out = totals.select(
            *by, *carry,
            F.col("rows").cast("bigint").alias("total_rows"),
            c_lit.cast("int").alias("total_columns"),
            F.col("missing").cast("bigint").alias("missing_cells"),
            F.col("outliers").cast("bigint").alias("outlier_cells"),
            F.col("duplicates").cast("bigint").alias("duplicate_rows"),
            incons.alias("inconsistencies"),
            (c_lit - F.col("missing_cols")).cast("int").alias("clean_columns"))
        out = out.withColumn("total_issues", (
            F.col("missing_cells") + F.col("outlier_cells")
            + F.col("duplicate_rows") + F.col("inconsistencies")).cast("bigint"))
        out = out.withColumn("quality_score", quality_score(
            F.col("total_rows"), F.col("total_columns"), F.col("missing_cells"),
            F.col("outlier_cells"), F.col("duplicate_rows"),
            F.col("inconsistencies")))
        out = out.withColumn("grade", grade(F.col("quality_score")))
        return out.select(*by, *carry, *SUMMARY_COLUMNS)


def audit_parts(df: DataFrame, spec: AuditSpec | None = None,
                by: Sequence[str] = (), carry: Sequence[str] = (),
                exact: bool = True) -> AuditParts:
    """Compute the shared aggregates of an audit of ``df`` per ``by`` group.

    ``carry`` names columns that are constant within a group (such as a
    batch's file name); they are kept with the group's result.  Quartile
    fences are exact unless ``exact=False`` asks for sketched ones.
    """
    spec = spec or AuditSpec.from_schema(df.schema)
    by = tuple(by)
    base = detect.base_counts(df, spec, by, carry)
    fence_table = counts = None
    if spec.numeric:
        values = detect.numeric_values(df, spec, by)
        fence_table = detect.fences(values, by, exact=exact, counted=bool(by))
        counts = detect.outlier_counts(values, fence_table, by)
    dups = detect.duplicate_counts(df, spec, by)
    kinds = detect.kind_counts(df, spec, by) if spec.kinded else None
    return AuditParts(spec, by, base, fence_table, counts, dups, kinds,
                      tuple(carry))


def audit(df: DataFrame, spec: AuditSpec | None = None,
          by: Sequence[str] = (), carry: Sequence[str] = (),
          exact: bool = True) -> DataFrame:
    """Headline audit numbers of ``df``, one row per ``by`` group."""
    return audit_parts(df, spec, by, carry, exact).summary()
