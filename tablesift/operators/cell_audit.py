"""Audits of many small tables held as one long table of cells.

Uploaded files each have their own columns, so they are audited from a long
table with one row per (file, data row, column) instead of one wide schema.
The input needs these columns:

    <key>, row_id, ordinal, dtype, value (text, null when missing),
    num        - the value as double in numeric columns, else null,
    numeric    - whether the cell's column is numeric,
    pad_text   - the text checked for padding, else null,
    kind       - the cell's stored kind where kinds can mix, else null;

the findings and the profile per column also need column_name.  Cells that are
read several times are checkpointed first, unless the caller says they are ``ready``.

Every statistic is a grouped aggregate over (file, column) or (file, row),
so any number of files is audited in one job, and a large file is spread
over many tasks like any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.functions.lexical import only_numeric_kinds
from tablesift.functions.numbers import round_even
from tablesift.functions.scoring import grade, quality_score
from tablesift.functions.text import is_padded
from tablesift.operators import detect
from tablesift.operators.audit import MIN_OUTLIER_VALUES, SUMMARY_COLUMNS
from tablesift.operators.evidence import DUPLICATE_EXAMPLES
from tablesift.operators.order import order_statistics
from tablesift.session import join_stats, materialize

CELL_EXAMPLES = 5


def mixed_kinds(kinds: Column) -> Column:
    """More than one kind, unless the kinds are exactly int and float."""
    return (F.size(kinds) > 1) & ~only_numeric_kinds(kinds)


def cell_content() -> Column:
    """What makes two cells of a column equal: the number in numeric columns,
    else kind and exact text.

    Doubles merge neighbouring large whole numbers, so int64 keeps the digits too.
    """
    return F.struct(
        "num", F.when(F.col("dtype") == "int64", F.col("value").try_cast("decimal(38,0)")).alias("whole"),
        F.when(~F.col("numeric"), F.col("kind")).alias("kind"),
        F.when(~F.col("numeric"), F.col("value")).alias("text"))


def row_contents(cells: DataFrame, key: str) -> DataFrame:
    """Each row's cells as one comparable value, ``__sig``."""
    return cells.groupBy(key, "row_id").agg(F.array_sort(F.collect_list(
        F.struct("ordinal", cell_content().alias("content")))).alias("__sig"))


def audit_cells(cells: DataFrame, key: str = "file_id", ready: bool = False) -> DataFrame:
    """Headline audit numbers per ``key`` (one table each) from long cells.

    The cells feed four aggregates; they are checkpointed once so that
    whatever produced them (parsing uploaded files, say) runs once.
    """
    cells = cells if ready else materialize(cells)
    per_col = cells.groupBy(key, "ordinal").agg(
        F.count_if(F.col("value").isNull()).alias("__miss"),
        F.count_if(is_padded(F.col("pad_text"))).alias("__pad"),
        F.collect_set("kind").alias("__kinds"),
        F.max("row_id").alias("__last_row"))
    per_table = per_col.groupBy(key).agg(
        (F.max("__last_row") + 1).alias("total_rows"),
        (F.max("ordinal") + 1).alias("total_columns"),
        F.sum("__miss").alias("missing_cells"),
        F.count_if(F.col("__miss") > 0).alias("__missing_cols"),
        F.count_if(F.col("__pad") > 0).alias("__padded_cols"),
        F.count_if(mixed_kinds(F.col("__kinds"))).alias("__mixed_cols"))

    values = cells.where(F.col("numeric") & F.col("num").isNotNull()).select(
        key, F.col("ordinal").alias("__ord"), F.col("num").alias("__v"))
    fences = detect.fences(values, [key])
    counts = detect.outlier_counts(
        values, fences.where(F.col("n") > MIN_OUTLIER_VALUES), [key])
    outliers = counts.groupBy(key).agg(F.sum("issue_count").alias("outlier_cells"))

    dups = row_contents(cells, key).groupBy(key, "__sig").agg(F.count(F.lit(1)).alias("__c")).groupBy(
        key).agg(F.sum(F.col("__c") - 1).alias("duplicate_rows"))

    out = per_table.join(outliers, key, "left").join(dups, key, "left")
    out = out.select(
        key,
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("total_columns").cast("int").alias("total_columns"),
        F.col("missing_cells").cast("bigint").alias("missing_cells"),
        F.coalesce(F.col("outlier_cells"), F.lit(0)).cast("bigint").alias("outlier_cells"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        (F.col("__padded_cols") + F.col("__mixed_cols")).cast("int").alias("inconsistencies"),
        (F.col("total_columns") - F.col("__missing_cols")).cast("int").alias("clean_columns"))
    out = out.withColumn("total_issues", (
        F.col("missing_cells") + F.col("outlier_cells") + F.col("duplicate_rows")
        + F.col("inconsistencies")).cast("bigint"))
    out = out.withColumn("quality_score", quality_score(
        F.col("total_rows"), F.col("total_columns"), F.col("missing_cells"),
        F.col("outlier_cells"), F.col("duplicate_rows"), F.col("inconsistencies")))
    out = out.withColumn("grade", grade(F.col("quality_score")))
    return out.select(key, *SUMMARY_COLUMNS)


def _with_examples(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Per group of ``keys``: how many rows were found, and the first ``most``
    of them as ``examples`` (row_id, num)."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("row_id"))
    first = found.withColumn("__place", place).where(F.col("__place") <= most).groupBy(
        *keys).agg(F.array_sort(F.collect_list(F.struct("row_id", "num"))).alias("examples"))
    return found.groupBy(*keys).agg(F.count(F.lit(1)).alias("issue_count")).join(first, keys)


def cell_issues(cells: DataFrame, key: str = "file_id", ready: bool = False) -> DataFrame:
    """Every finding behind ``audit_cells``, one row each.

    ``kind`` is missing, outlier, mixed_type, whitespace (per column) or
    duplicate (per table, without a column).  Examples are the lowest row ids
    concerned; a duplicate is a row that repeats an earlier one.
    """
    cells = cells if ready else materialize(cells)
    column = [key, "ordinal"]
    present = F.col("value").isNotNull()
    columns = cells.groupBy(*column).agg(
        F.first("column_name").alias("column_name"), F.count(F.lit(1)).alias("__rows"),
        F.count("value").alias("__present"),
        F.count_if(is_padded(F.col("pad_text"))).alias("__pad"))

    def finding(df: DataFrame, kind: str, percentage: Column, rows: Column | None = None,
                values: Column | None = None, kinds: Column | None = None,
                name: Column | None = None) -> DataFrame:
        none = F.lit(None)
        return df.select(
            key, F.lit(kind).alias("kind"),
            (F.col("column_name") if name is None else name).cast("string").alias("column_name"),
            F.col("ordinal").cast("int").alias("ordinal"),
            F.col("issue_count").cast("bigint").alias("issue_count"),
            percentage.alias("percentage"),
            (none if rows is None else rows).cast("array<bigint>").alias("example_rows"),
            (none if values is None else values).cast("array<double>").alias("example_values"),
            (none if kinds is None else kinds).cast("array<string>").alias("kinds"))

    count, example_rows = F.col("issue_count"), F.col("examples.row_id")
    missing = _with_examples(cells.where(~present), column, CELL_EXAMPLES).join(columns, column)

    numbers = cells.where(F.col("numeric") & F.col("num").isNotNull())
    fences = detect.fences(numbers.select(
        key, F.col("ordinal").alias("__ord"), F.col("num").alias("__v")), [key])
    fences = fences.where(F.col("n") > MIN_OUTLIER_VALUES).select(
        key, F.col("__ord").alias("ordinal"), "lower_fence", "upper_fence")
    outside = join_stats(numbers, fences, column).where(detect.is_outside(
        F.col("num"), F.col("lower_fence"), F.col("upper_fence")))
    outliers = _with_examples(outside, column, CELL_EXAMPLES).join(columns, column)

    per_kind = cells.where(present & F.col("kind").isNotNull()).groupBy(*column, "kind").agg(
        F.count(F.lit(1)).alias("__n"), F.min("row_id").alias("__first"))
    mixed = per_kind.groupBy(*column).agg(
        F.count(F.lit(1)).alias("issue_count"), F.max("__n").alias("__top"),
        F.array_sort(F.collect_list(F.struct("__first", "kind")))["kind"].alias("__kinds"))
    mixed = mixed.where(mixed_kinds(F.col("__kinds"))).join(columns, column)

    # Only the first places within a set of equal rows can be examples.
    contents = row_contents(cells, key)
    copy = F.row_number().over(Window.partitionBy(key, "__sig").orderBy("row_id"))
    repeats = contents.withColumn("__copy", copy).where(
        F.col("__copy").between(2, DUPLICATE_EXAMPLES + 1)).withColumn("num", F.lit(None))
    sets = contents.groupBy(key, "__sig").agg(F.count(F.lit(1)).alias("__n"))
    duplicates = (sets.groupBy(key).agg(F.sum(F.col("__n") - 1).alias("issue_count"),
                                        F.sum("__n").alias("__rows"))
                  .join(_with_examples(repeats, [key], DUPLICATE_EXAMPLES).drop("issue_count"), key)
                  .withColumn("ordinal", F.lit(None)))

    return (finding(missing, "missing", detect.pct(count, F.col("__rows")), example_rows)
            .unionByName(finding(
                outliers, "outlier", detect.pct(count, F.col("__present")), example_rows,
                F.transform("examples", lambda e: round_even(e["num"], 2))))
            .unionByName(finding(
                mixed, "mixed_type",
                detect.pct(F.col("__present") - F.col("__top"), F.col("__present")),
                kinds=F.col("__kinds")))
            .unionByName(finding(
                columns.where(F.col("__pad") > 0).withColumn("issue_count", F.col("__pad")),
                "whitespace", detect.pct(count, F.col("__present"))))
            .unionByName(finding(duplicates, "duplicate", detect.pct(count, F.col("__rows")),
                                 example_rows, name=F.lit(None))))


def cell_profile(cells: DataFrame, key: str = "file_id", ready: bool = False) -> DataFrame:
    """Type, counts, distinct values and numeric statistics of every column.

    Numbers are distinct as numbers (1 and 1.0 are one value), other cells by
    kind and exact text.  Statistics are null for columns without numbers.
    """
    cells = cells if ready else materialize(cells)
    column = [key, "ordinal"]
    distinct = cells.where("value is not null").select(
        *column, cell_content().alias("__value")).distinct()
    unique = distinct.groupBy(*column).agg(F.count(F.lit(1)).alias("__unique"))
    counts = cells.groupBy(*column).agg(
        F.first("column_name").alias("column_name"), F.first("dtype").alias("dtype"),
        F.count("value").alias("non_null_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.avg("num").alias("mean"), F.stddev_samp("num").alias("std"),
        F.min("num").alias("min"), F.max("num").alias("max"))
    medians = order_statistics(cells.where("num is not null").select(*column, "num"), column,
                               "num", [0.5], names=["median"]).select(*column, "median")
    return counts.join(unique, column, "left").join(medians, column, "left").select(
        *column, "column_name", "dtype", "non_null_count", "null_count",
        F.coalesce("__unique", F.lit(0)).cast("bigint").alias("unique_count"),
        *[round_even(F.col(c), 2).alias(c) for c in ("mean", "std", "min", "max", "median")])
