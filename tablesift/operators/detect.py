"""Issue detection: missing cells, outliers, duplicate rows, mixed types and
padded text, each per group of ``by`` columns (the whole table when empty).

Results share one long shape, the ``issues`` table:

    by..., kind, column_name, ordinal, issue_count, percentage

Percentages are 0-100 and rounded half to even at two decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.functions.lexical import only_numeric_kinds
from tablesift.functions.numbers import round_even
from tablesift.functions.text import is_padded
from tablesift.operators.order import order_statistics
from tablesift.operators.spec import AuditSpec, named
from tablesift.session import join_stats, null_safe_join

ROWS = "__rows"
IQR_FACTOR = 1.5


def _miss(i: int) -> str:
    return f"__miss{i}"


def _pad(i: int) -> str:
    return f"__pad{i}"


def pct(part, whole, digits: int = 2):
    """Share in percent, rounded half to even; 0 when the whole is 0."""
    ratio = F.try_divide(part.cast("double"), whole.cast("double")) * 100.0
    return F.coalesce(round_even(ratio, digits), F.lit(0.0))


def base_counts(df: DataFrame, spec: AuditSpec, by: Sequence[str] = (),
                carry: Sequence[str] = ()) -> DataFrame:
    """One pass: row count, missing cells per column, padded values per text
    column.  One row per group; the number of columns read does not change
    the number of scans.  ``carry`` columns keep their smallest value."""
    aggs = [F.min(c).alias(c) for c in carry]
    aggs.append(F.count(F.lit(1)).alias(ROWS))
    for i, c in enumerate(spec.columns):
        aggs.append(F.count_if(spec.missing(c)).alias(_miss(i)))
    for c in spec.padded_checked:
        aggs.append(F.count_if(is_padded(spec.text_of(c))).alias(
            _pad(spec.ordinal(c))))
    return df.groupBy(*by).agg(*aggs)


def _stack(base: DataFrame, by: Sequence[str], entries: list) -> DataFrame:
    """Turn per-column aggregate fields into one row per column."""
    return base.select(*by, F.explode(F.array(*entries)).alias("__e")).select(
        *by, "__e.*")


def missing_issues(base: DataFrame, spec: AuditSpec,
                   by: Sequence[str] = ()) -> DataFrame:
    entries = [
        F.struct(F.lit("missing").alias("kind"), F.lit(c).alias("column_name"),
                 F.lit(i).alias("ordinal"), F.col(_miss(i)).alias("issue_count"),
                 pct(F.col(_miss(i)), F.col(ROWS)).alias("percentage"))
        for i, c in enumerate(spec.columns)]
    return _stack(base, by, entries).where(F.col("issue_count") > 0)


def whitespace_issues(base: DataFrame, spec: AuditSpec,
                      by: Sequence[str] = ()) -> DataFrame:
    entries = []
    for c in spec.padded_checked:
        i = spec.ordinal(c)
        present = F.col(ROWS) - F.col(_miss(i))
        entries.append(F.struct(
            F.lit("whitespace").alias("kind"), F.lit(c).alias("column_name"),
            F.lit(i).alias("ordinal"), F.col(_pad(i)).alias("issue_count"),
            pct(F.col(_pad(i)), present).alias("percentage")))
    if not entries:
        return _empty_issues(base, by)
    return _stack(base, by, entries).where(F.col("issue_count") > 0)


def _empty_issues(base: DataFrame, by: Sequence[str]) -> DataFrame:
    return base.select(
        *by, F.lit("none").alias("kind"), F.lit(None).cast("string").alias("column_name"),
        F.lit(0).alias("ordinal"), F.lit(0).cast("bigint").alias("issue_count"),
        F.lit(0.0).alias("percentage")).where(F.lit(False))


def numeric_values(df: DataFrame, spec: AuditSpec, by: Sequence[str] = (),
                   columns: Sequence[str] | None = None,
                   finite: bool = False) -> DataFrame:
    """Present numeric values in long form: by..., __ord, __v (double).

    Null and NaN are dropped; with ``finite`` infinities are dropped too.
    """
    cols = list(columns) if columns is not None else list(spec.numeric)
    entries = [F.struct(F.lit(spec.ordinal(c)).alias("__ord"),
                        spec.numeric_value(c).alias("__v")) for c in cols]
    long = df.select(*by, F.explode(F.array(*entries)).alias("__e")).select(
        *by, "__e.*").where(F.col("__v").isNotNull())
    if finite:
        long = long.where(~F.col("__v").isin(float("inf"), float("-inf")))
    return long


def fences(values: DataFrame, by: Sequence[str] = (),
           k: float = IQR_FACTOR, exact: bool = True,
           accuracy: int = 10_000, counted: bool = False) -> DataFrame:
    """Interpolated quartiles and Tukey fences per group and column.

    Returns by..., __ord, n, q1, q3, lower_fence, upper_fence.  With
    ``exact=False`` the quartiles come from a bounded-memory sketch whose rank
    error is at most n / ``accuracy``.  Exact fences can come ``counted``: with
    ``issue_count``, the number of outliers, found while a group's values are together.
    """
    iqr = F.col("q3") - F.col("q1")
    lower, upper = F.col("q1") - iqr * k, F.col("q3") + iqr * k
    if exact:
        q = order_statistics(values, [*by, "__ord"], "__v", [0.25, 0.75],
                             names=["q1", "q3"], few_groups=not by,
                             matching=is_outside(F.col("__v"), lower, upper) if counted else None)
    else:
        sketch = values.groupBy(*by, "__ord").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("__v", [0.25, 0.75], accuracy).alias("__q"))
        q = sketch.select(*by, "__ord", "n", F.col("__q")[0].alias("q1"),
                          F.col("__q")[1].alias("q3"))
    return q.select(*by, "__ord", "n", "q1", "q3",
                    lower.alias("lower_fence"), upper.alias("upper_fence"),
                    *([F.col("matching").alias("issue_count")] if exact and counted else []))


def is_outside(v, lower, upper):
    """Strictly outside the fences; a value on a fence is not an outlier.

    Two infinite quartiles give NaN fences, which nothing lies outside of.
    """
    lower, upper = F.lit(lower), F.lit(upper)
    return ((v < lower) | (v > upper)) & ~F.isnan(lower) & ~F.isnan(upper)


def outlier_counts(values: DataFrame, fence_table: DataFrame,
                   by: Sequence[str] = ()) -> DataFrame:
    """Outliers per group and column: by..., __ord, n, ..., issue_count.

    Fences that come counted hold the answer already."""
    if "issue_count" in fence_table.columns:
        return fence_table
    joined = join_stats(values, fence_table, [*by, "__ord"],
                        null_safe=bool(by), bounded=not by)
    counts = joined.groupBy(*by, "__ord").agg(F.count_if(is_outside(
        F.col("__v"), F.col("lower_fence"), F.col("upper_fence"))).alias(
            "issue_count"))
    return null_safe_join(counts, fence_table, [*by, "__ord"])


def outlier_issues(counts: DataFrame, spec: AuditSpec,
                   by: Sequence[str] = (), min_values: int = 3) -> DataFrame:
    """Outlier findings of columns with more than ``min_values`` values."""
    name = F.element_at(F.array(*[F.lit(c) for c in spec.columns]),
                        F.col("__ord") + 1)
    return counts.where((F.col("n") > min_values) & (F.col("issue_count") > 0)
                        ).select(
        *by, F.lit("outlier").alias("kind"), name.alias("column_name"),
        F.col("__ord").alias("ordinal"), F.col("issue_count"),
        pct(F.col("issue_count"), F.col("n")).alias("percentage"))


def duplicate_counts(df: DataFrame, spec: AuditSpec,
                     by: Sequence[str] = ()) -> DataFrame:
    """Rows equal on all audited columns to another row of their group.

    Nulls equal nulls and NaN equals NaN; of each set of equal rows all but
    one count.  Grouping aggregates partially before the shuffle, so a hot
    set of copies collapses on the map side.
    """
    keys = list(dict.fromkeys([*by, *spec.columns]))
    sets = df.groupBy(*map(named, keys)).agg(F.count(F.lit(1)).alias("__copies"))
    return sets.groupBy(*by).agg(
        F.sum(F.col("__copies") - 1).alias("total_duplicates"))


def kind_counts(df: DataFrame, spec: AuditSpec, by: Sequence[str] = (),
                order: Sequence[str] = ()) -> DataFrame:
    """Cell kinds per group and cell column.

    Returns by..., __ord, n_kinds, cells, top (cells of the commonest kind)
    and, when ``order`` is given, ``kinds`` in order of first appearance.
    """
    parts = []
    for c in spec.kinded:
        per_kind = df.where(named(c).isNotNull()).groupBy(
            *by, spec.kind_of(c).alias("__kind")).agg(
            F.count(F.lit(1)).alias("__n"),
            *([F.min(F.struct(*order)).alias("__first")] if order else []))
        aggs = [F.count(F.lit(1)).alias("n_kinds"),
                F.sum("__n").alias("cells"), F.max("__n").alias("top"),
                F.collect_set("__kind").alias("__kindset")]
        if order:
            aggs.append(F.transform(
                F.array_sort(F.collect_list(F.struct("__first", "__kind"))),
                lambda e: e["__kind"]).alias("kinds"))
        counted = per_kind.groupBy(*by).agg(*aggs)
        if c in spec.lexical:
            # Text spelling only ints and floats is a numeric column.
            counted = counted.withColumn("n_kinds", F.when(
                only_numeric_kinds(F.col("__kindset")), F.lit(1)).otherwise(F.col("n_kinds")))
        parts.append(counted.drop("__kindset").withColumn(
            "__ord", F.lit(spec.ordinal(c))))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mixed_type_issues(kinds: DataFrame, spec: AuditSpec,
                      by: Sequence[str] = ()) -> DataFrame:
    name = F.element_at(F.array(*[F.lit(c) for c in spec.columns]),
                        F.col("__ord") + 1)
    cols = [*by, F.lit("mixed_type").alias("kind"), name.alias("column_name"),
            F.col("__ord").alias("ordinal"),
            F.col("n_kinds").alias("issue_count"),
            pct(F.col("cells") - F.col("top"), F.col("cells")).alias("percentage")]
    if "kinds" in kinds.columns:
        cols.append(F.col("kinds"))
    return kinds.where(F.col("n_kinds") > 1).select(*cols)
