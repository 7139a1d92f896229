"""Evidence for findings: the first few offending cells or rows in load order.

"First k" is computed with a ranking window whose filter Spark turns into a
group limit applied before the shuffle as well as after it, so each task
forwards at most k candidates per group and a hot group never reaches one
task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.functions.numbers import round_even
from tablesift.operators import detect
from tablesift.operators.spec import AuditSpec, named
from tablesift.session import join_stats

MISSING_EXAMPLES = 5
OUTLIER_EXAMPLES = 5
DUPLICATE_EXAMPLES = 10


def first_k(cells: DataFrame, group: Sequence[str], order: Sequence[str],
            k: int) -> DataFrame:
    """The first ``k`` distinct positions per group, ranked 1..k.

    Rows sharing a position (whole copies) count once.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    top = cells.withColumn("rank", F.dense_rank().over(w)).where(
        F.col("rank") <= k)
    return top.dropDuplicates([*group, *order]).withColumn(
        "rank", F.col("rank").cast("int"))


def missing_examples(df: DataFrame, spec: AuditSpec, order: Sequence[str],
                     k: int = MISSING_EXAMPLES) -> DataFrame:
    """First ``k`` missing positions of each column with missing cells."""
    flagged = F.filter(
        F.array(*[F.when(spec.missing(c), F.lit(i))
                  for i, c in enumerate(spec.columns)]),
        lambda x: x.isNotNull())
    cells = df.select(*order, F.explode(flagged).alias("__ord"))
    top = first_k(cells, ["__ord"], order, k)
    name = F.element_at(F.array(*[F.lit(c) for c in spec.columns]),
                        F.col("__ord") + 1)
    return top.select(name.alias("column_name"), "rank", *order)


def outlier_examples(df: DataFrame, spec: AuditSpec, fence_table: DataFrame,
                     order: Sequence[str], k: int = OUTLIER_EXAMPLES,
                     min_values: int = 3) -> DataFrame:
    """First ``k`` outlying values of each numeric column with outliers.

    Values are rounded half to even at two decimals.
    """
    entries = [F.struct(F.lit(spec.ordinal(c)).alias("__ord"),
                        spec.numeric_value(c).alias("__v"))
               for c in spec.numeric]
    values = df.select(*order, F.explode(F.array(*entries)).alias("__e")).select(
        *order, "__e.*").where(F.col("__v").isNotNull())
    active = fence_table.where(F.col("n") > min_values)
    joined = join_stats(values, active, ["__ord"], bounded=True)
    outside = joined.where(detect.is_outside(
        F.col("__v"), F.col("lower_fence"), F.col("upper_fence")))
    top = first_k(outside.select(*order, "__ord", "__v"), ["__ord"], order, k)
    name = F.element_at(F.array(*[F.lit(c) for c in spec.columns]),
                        F.col("__ord") + 1)
    return top.select(name.alias("column_name"), "rank", *order,
                      round_even(F.col("__v"), 2).alias("value"))


def _equal_rows_window(spec: AuditSpec, order: Sequence[str]) -> Window:
    return Window.partitionBy(*map(named, spec.columns)).orderBy(*order)


def duplicate_examples(df: DataFrame, spec: AuditSpec, order: Sequence[str],
                       k: int = DUPLICATE_EXAMPLES) -> DataFrame:
    """The first ``k`` rows, in load order, that repeat an earlier row.

    Within each set of equal rows only the first k + 1 positions can matter,
    so the set is cut there before the global top k.
    """
    ranked = df.select(*order, *map(named, spec.columns)).withColumn(
        "__rn", F.row_number().over(_equal_rows_window(spec, order))).where(
        F.col("__rn") <= k + 1)
    repeats = ranked.where(F.col("__rn") > 1).select(*order)
    first = repeats.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return first.select(F.row_number().over(w).cast("int").alias("rank"),
                        *order)


def duplicate_groups(df: DataFrame, spec: AuditSpec,
                     order: Sequence[str]) -> DataFrame:
    """Each set of two or more equal rows with its first position and size."""
    sets = df.groupBy(*map(named, spec.columns)).agg(
        F.min(F.struct(*order)).alias("__first"),
        F.count(F.lit(1)).alias("copies"))
    return sets.where(F.col("copies") > 1).select(
        *[F.col("__first")[c].alias(f"first_{c}") for c in order],
        F.col("copies").cast("bigint").alias("copies"))


def with_examples(issues: DataFrame, df: DataFrame, spec: AuditSpec,
                  fence_table: DataFrame | None, order: Sequence[str]) -> DataFrame:
    """Add ``examples`` (texts) to the findings of a whole table.

    Missing cells are shown by their position, outliers by their value and mixed
    types by the kinds in order of appearance; padded text has no examples.
    """
    shown = [missing_examples(df, spec, order).select(
        F.lit("missing").alias("kind"), "column_name", "rank",
        F.concat_ws(":", *order).alias("text"))]
    if fence_table is not None:
        shown.append(outlier_examples(df, spec, fence_table, order).select(
            F.lit("outlier").alias("kind"), "column_name", "rank",
            F.col("value").cast("string").alias("text")))
    kinds = detect.kind_counts(df, spec, order=order) if spec.kinded else None
    if kinds is not None:
        shown.append(detect.mixed_type_issues(kinds, spec).select(
            "kind", "column_name", F.posexplode("kinds").alias("rank", "text")))
    rows = shown[0]
    for more in shown[1:]:
        rows = rows.unionByName(more)
    lists = rows.groupBy("kind", "column_name").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "text"))),
        lambda e: e["text"]).alias("examples"))
    return issues.join(lists, ["kind", "column_name"], "left").withColumn(
        "examples", F.coalesce("examples", F.array().cast("array<string>")))


def preview(df: DataFrame, order: Sequence[str | Column], rows: int = 20
            ) -> DataFrame:
    """The first ``rows`` rows in ``order``."""
    return df.orderBy(*order).limit(rows)
