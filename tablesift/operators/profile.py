"""Column profiles, numeric statistics and equal-width histograms, per group
of ``by`` columns (the whole table when empty)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.functions.numbers import round_even
from tablesift.operators import detect
from tablesift.operators.order import order_statistics
from tablesift.operators.spec import AuditSpec
from tablesift.session import join_stats, null_safe_join

HISTOGRAM_BINS = 20
HISTOGRAM_COLUMNS = 4


def _column_names(spec: AuditSpec):
    return F.element_at(F.array(*[F.lit(c) for c in spec.columns]),
                        F.col("__ord") + 1)


def column_profile(df: DataFrame, spec: AuditSpec, by: Sequence[str] = (),
                   exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per group and column: dtype, non-null, null and distinct counts.

    NaN counts as missing.  Distinct counts are exact by default; they run
    in their own aggregate, since Spark expands each row once per column for
    them.  With ``exact=False`` they are HyperLogLog estimates (relative
    standard deviation ``rsd``), which need no expansion.
    """
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(detect.ROWS),
        *[F.count_if(spec.missing(c)).alias(f"__m{i}")
          for i, c in enumerate(spec.columns)])
    def distinct_count(c):
        v = spec.value(c)
        return F.count_distinct(v) if exact else F.approx_count_distinct(v, rsd)

    distinct = df.groupBy(*by).agg(
        *[distinct_count(c).alias(f"__u{i}") for i, c in enumerate(spec.columns)])
    entries_c = [F.struct(F.lit(i).alias("__ord"),
                          (F.col(detect.ROWS) - F.col(f"__m{i}")).alias("non_null_count"),
                          F.col(f"__m{i}").alias("null_count"))
                 for i in range(len(spec.columns))]
    entries_u = [F.struct(F.lit(i).alias("__ord"),
                          F.col(f"__u{i}").alias("unique_count"))
                 for i in range(len(spec.columns))]
    long_c = counts.select(*by, F.explode(F.array(*entries_c)).alias("__e")
                           ).select(*by, "__e.*")
    long_u = distinct.select(*by, F.explode(F.array(*entries_u)).alias("__e")
                             ).select(*by, "__e.*")
    out = null_safe_join(long_c, long_u, [*by, "__ord"])
    dtypes = F.element_at(F.array(*[F.lit(spec.dtype_name(c))
                                    for c in spec.columns]), F.col("__ord") + 1)
    return out.select(
        *by, _column_names(spec).alias("column_name"),
        F.col("__ord").cast("int").alias("ordinal"), dtypes.alias("dtype"),
        F.col("non_null_count").cast("bigint").alias("non_null_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("unique_count").cast("bigint").alias("unique_count"))


def numeric_profile(df: DataFrame, spec: AuditSpec, by: Sequence[str] = (),
                    digits: int = 2) -> DataFrame:
    """Mean, sample std, min, max and median of each numeric column.

    Null and NaN are skipped; infinities count with IEEE arithmetic.  Values
    are rounded half to even; std is null below two values or when it is not
    a number.
    """
    values = detect.numeric_values(df, spec, by)
    moments = values.groupBy(*by, "__ord").agg(
        F.avg("__v").alias("mean"), F.stddev_samp("__v").alias("std"),
        F.min("__v").alias("min"), F.max("__v").alias("max"))
    median = order_statistics(values, [*by, "__ord"], "__v", [0.5],
                              names=["median"], few_groups=not by)
    stats = null_safe_join(moments, median.drop("n"), [*by, "__ord"])
    std = F.when(~F.isnan("std"), F.col("std"))
    return stats.select(
        *by, "__ord",
        round_even(F.col("mean"), digits).alias("mean"),
        round_even(std, digits).alias("std"),
        round_even(F.col("min"), digits).alias("min"),
        round_even(F.col("max"), digits).alias("max"),
        round_even(F.col("median"), digits).alias("median"))


def with_numeric_columns(groups: DataFrame, spec: AuditSpec,
                         by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every group paired with every listed column, as (by..., __ord)."""
    return groups.select(*by, F.explode(F.array(
        *[F.lit(spec.ordinal(c)) for c in columns])).alias("__ord"))


def histograms(df: DataFrame, spec: AuditSpec, by: Sequence[str] = (),
               bins: int = HISTOGRAM_BINS,
               max_columns: int = HISTOGRAM_COLUMNS) -> DataFrame:
    """Equal-width histograms of the first ``max_columns`` numeric columns.

    Only finite values are binned.  The range runs from the minimum to the
    maximum, ``v +- 0.5`` when they are equal and ``[0, 1]`` without values.
    Edge i is ``lo + i * ((hi - lo) / bins)``; bins are half-open except the
    last, which also holds the maximum.  Empty bins are listed with n = 0.
    """
    columns = list(spec.numeric[:max_columns])
    if not columns:
        return df.sparkSession.createDataFrame(
            [], f"{', '.join(f'`{b}` string' for b in by)}{', ' if by else ''}"
                "column_name string, bin int, lower_edge double, "
                "upper_edge double, n bigint")
    values = detect.numeric_values(df, spec, by, columns, finite=True)
    ranges = values.groupBy(*by, "__ord").agg(
        F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    frame = with_numeric_columns(groups, spec, by, columns)
    frame = null_safe_join(frame, ranges, [*by, "__ord"], how="left")
    lo = (F.when(F.col("__lo").isNull(), F.lit(0.0))
          .when(F.col("__lo") == F.col("__hi"), F.col("__lo") - 0.5)
          .otherwise(F.col("__lo")))
    hi = (F.when(F.col("__hi").isNull(), F.lit(1.0))
          .when(F.col("__lo") == F.col("__hi"), F.col("__hi") + 0.5)
          .otherwise(F.col("__hi")))
    frame = frame.select(*by, "__ord", lo.alias("__lo"), hi.alias("__hi"))

    width = (F.col("__hi") - F.col("__lo")) / bins

    def edge(i):
        return F.col("__lo") + i * width

    binned = join_stats(values, frame, [*by, "__ord"], null_safe=bool(by),
                        bounded=not by)
    raw = F.floor((F.col("__v") - F.col("__lo"))
                  * (F.lit(float(bins)) / (F.col("__hi") - F.col("__lo"))))
    idx = F.least(raw, F.lit(bins - 1))
    idx = F.when(F.col("__v") < edge(idx), idx - 1).otherwise(idx)
    idx = F.when((idx != bins - 1) & (F.col("__v") >= edge(idx + 1)),
                 idx + 1).otherwise(idx)
    counts = binned.groupBy(*by, "__ord", idx.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = frame.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = null_safe_join(grid, counts, [*by, "__ord", "bin"], how="left")
    return out.select(
        *by, _column_names(spec).alias("column_name"),
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower_edge"),
        edge(F.col("bin") + 1).alias("upper_edge"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
