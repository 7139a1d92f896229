"""Cleaning steps and whole-table cleaning plans.

A plan is an ordered list of (column, action) steps followed, optionally, by
deduplication, which always runs last.  Each step's statistic (mean, median,
mode, fences) is computed on the rows left by the earlier steps.  On a whole
table a statistic is one value; it is computed by a distributed aggregate,
brought back as a single scalar and inlined as a literal, so the final plan
is one scan with every filter and projection fused into it.

Actions:

* ``drop_missing``    - drop rows where the column is missing (null or NaN).
* ``fill_mean``       - numeric: fill missing with the unrounded mean.
* ``fill_median``     - numeric: fill missing with the interpolated median.
* ``fill_mode``       - any type: fill with the commonest present value, the
  smallest on a tie; skipped when the column has no present value.
* ``cap_outliers``    - numeric: clip to the 1.5 IQR fences; missing stays null.
* ``remove_outliers`` - numeric: keep rows inside the fences, inclusive;
  rows with a missing value go too.
* ``strip_whitespace``- text: strip white space at both ends (text of ``str``
  cells for cell columns).

Filled, capped and medians make a numeric column double.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablesift.functions.text import strip_ws
from tablesift.operators import detect
from tablesift.operators.order import order_statistics
from tablesift.operators.spec import AuditSpec, named

ACTIONS = (
    "drop_missing", "fill_mean", "fill_median", "fill_mode",
    "cap_outliers", "remove_outliers", "strip_whitespace",
)
NUMERIC_ACTIONS = ("fill_mean", "fill_median", "cap_outliers", "remove_outliers")
DEDUPE_KEY = "remove_duplicates"
DEDUPE_ON = "yes"


def step_problem(spec: AuditSpec, column: str, action: str) -> str | None:
    """Why a step cannot run, or None when it can."""
    if column not in spec.columns:
        return "unknown_column"
    if action not in ACTIONS:
        return "unknown_action"
    if action in NUMERIC_ACTIONS and not isinstance(spec.dtype(column), NumericType):
        return "wrong_type"
    if action == "strip_whitespace" and column not in spec.padded_checked:
        return "wrong_type"
    return None


def stripped(spec: AuditSpec, column: str) -> Column:
    """The column with white space stripped from its text."""
    col = named(column)
    if column in spec.cells:
        return F.when(col.isNull(), col).otherwise(F.struct(
            col["kind"].alias("kind"),
            F.when(col["kind"] == "str", strip_ws(col["text"]))
             .otherwise(col["text"]).alias("text")))
    return strip_ws(col)


def remove_duplicates(df: DataFrame, spec: AuditSpec, order: Sequence[str],
                      by: Sequence[str] = (), copies: str | None = None) -> DataFrame:
    """Keep, of each set of rows equal on the data columns, the first in order.
    A column named ``copies`` is added with the size of the set, if asked for.

    The other columns of the kept row ride along in a ``min`` over a struct
    led by the order columns, which Spark aggregates partially before the
    shuffle; a hot set of copies never gathers in one task.
    """
    keys = list(dict.fromkeys([*by, *spec.columns]))
    rest = [c for c in df.columns if c not in keys and c not in order]
    kept = df.groupBy(*map(named, keys)).agg(
        F.min(F.struct(*map(named, [*order, *rest]))).alias("__keep"),
        *([F.count(F.lit(1)).alias(copies)] if copies else []))
    return kept.select(*[F.col("__keep")[c].alias(c) if c not in keys
                         else named(c) for c in df.columns], *([copies] if copies else []))


@dataclass
class StepLog:
    """What one executed step changed."""

    step: int
    column_name: str
    action: str
    affected: int | None
    fill_value: str | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None
    rows_before: int = 0
    rows_after: int = 0


@dataclass
class CleanResult:
    data: DataFrame
    changes: list[StepLog] = field(default_factory=list)
    skipped: list[tuple[str, str, str]] = field(default_factory=list)


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def _round_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, float):
        return repr(_even(v, 2))
    return str(v)


def _even(v: float | None, digits: int) -> float | None:
    """Round half to even on the binary value, as in the column expressions."""
    if v is None:
        return None
    if math.isinf(v) or math.isnan(v):
        return v
    scale = 10.0 ** digits
    return float(round(v * scale)) / scale


def whole_table_fences(df: DataFrame, spec: AuditSpec, column: str):
    values = detect.numeric_values(df, spec, columns=[column])
    row = detect.fences(values).first()
    if row is None:
        return None, None
    return row["lower_fence"], row["upper_fence"]


def whole_table_median(df: DataFrame, spec: AuditSpec, column: str):
    values = detect.numeric_values(df, spec, columns=[column])
    return _scalar(order_statistics(values, ["__ord"], "__v", [0.5],
                                    names=["median"], few_groups=True).select("median"))


def whole_table_mode(df: DataFrame, spec: AuditSpec, column: str):
    present = df.where(~spec.missing(column)).groupBy(
        spec.value(column).alias("__m")).count()
    return _scalar(present.orderBy(F.desc("count"), F.asc("__m")).limit(1)
                   .select("__m"))


def _count(df: DataFrame) -> int:
    return df.count()


def apply_step(df: DataFrame, spec: AuditSpec, column: str, action: str,
               step: int, rows_before: int, with_log: bool = True
               ) -> tuple[DataFrame, StepLog]:
    """Apply one valid step to a whole table."""
    col = named(column)
    miss = spec.missing(column)
    log = StepLog(step, column, action, None, rows_before=rows_before)
    if action == "drop_missing":
        out = df.where(~miss)
    elif action in ("fill_mean", "fill_median"):
        if action == "fill_mean":
            stat = _scalar(df.agg(F.avg(spec.numeric_value(column))))
        else:
            stat = whole_table_median(df, spec, column)
        value = spec.numeric_value(column)
        filled = value if stat is None else F.coalesce(value, F.lit(float(stat)))
        if with_log:
            log.affected = _count(df.where(miss)) if stat is not None else 0
        log.fill_value = _round_text(stat)
        out = df.withColumn(column, filled)
    elif action == "fill_mode":
        stat = whole_table_mode(df, spec, column)
        if stat is None:
            return df, None
        if with_log:
            log.affected = _count(df.where(miss))
        log.fill_value = _round_text(stat)
        lit = F.lit(stat).cast(spec.dtype(column))
        if column in spec.cells:
            lit = F.struct(F.lit(stat["kind"]).alias("kind"),
                           F.lit(stat["text"]).alias("text"))
        out = df.withColumn(column, F.when(miss, lit).otherwise(spec.value(column)))
    elif action in ("cap_outliers", "remove_outliers"):
        lo, hi = whole_table_fences(df, spec, column)
        log.lower_fence, log.upper_fence = _even(lo, 2), _even(hi, 2)
        value = spec.numeric_value(column)
        if action == "cap_outliers":
            if lo is None or math.isnan(lo) or math.isnan(hi):
                capped = value
            else:
                capped = (F.when(value < lo, F.lit(lo)).when(value > hi, F.lit(hi))
                          .otherwise(value))
            if with_log and lo is not None:
                log.affected = _count(df.where(detect.is_outside(value, lo, hi)))
            elif with_log:
                log.affected = 0
            out = df.withColumn(column, capped)
        else:
            if lo is None:
                out = df.where(F.lit(False))
            else:
                out = df.where(value.between(F.lit(lo), F.lit(hi)))
    elif action == "strip_whitespace":
        out = df.withColumn(column, stripped(spec, column))
    else:
        raise ValueError(f"unknown action {action!r}")
    return out, log


def clean_table(df: DataFrame, spec: AuditSpec,
                steps: Sequence[tuple[str, str]], dedupe: bool = False,
                order: Sequence[str] = (), with_log: bool = True
                ) -> CleanResult:
    """Run an ordered plan over a whole table; deduplication runs last.

    Steps that cannot run (unknown column or action, wrong type) are
    skipped and listed in ``skipped`` with the reason.  ``with_log`` counts
    rows before and after each step for the change log.
    """
    result = CleanResult(df)
    rows = _count(df) if with_log else 0
    step_no = 0
    for column, action in steps:
        problem = step_problem(spec, column, action)
        if problem:
            result.skipped.append((column, action, problem))
            continue
        out, log = apply_step(result.data, spec, column, action, step_no + 1,
                              rows, with_log)
        if log is None:
            continue
        step_no += 1
        result.data = out
        if with_log:
            after = _count(out)
            if action in ("drop_missing", "remove_outliers"):
                log.affected = rows - after
            log.rows_after = after
            rows = after
        result.changes.append(log)
    if dedupe:
        out = remove_duplicates(result.data, spec, order)
        step_no += 1
        log = StepLog(step_no, DEDUPE_KEY, DEDUPE_ON, None, rows_before=rows)
        if with_log:
            after = _count(out)
            log.affected, log.rows_after = rows - after, after
        result.data = out
        result.changes.append(log)
    return result


CHANGE_LOG_SCHEMA = (
    "step int, column_name string, action string, affected bigint, "
    "fill_value string, lower_fence double, upper_fence double, "
    "rows_before bigint, rows_after bigint"
)


def change_log_frame(spark, changes: Sequence[StepLog]) -> DataFrame:
    """The change log of a whole-table plan as a small DataFrame."""
    rows = [(c.step, c.column_name, c.action, c.affected, c.fill_value,
             c.lower_fence, c.upper_fence, c.rows_before, c.rows_after)
            for c in changes]
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)

