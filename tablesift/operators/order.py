"""Positions in a total order, computed without a single-task window.

Rows are numbered in load order by a range-partitioned sort.  A window without
``partitionBy`` would sort everything in one task, and a window per group puts a
hot group into one task.  Instead the rows are range-partitioned on (keys, order)
- Spark samples the data, so a group holding a third of all rows is cut across
many partitions - sorted within each partition, and tagged with their position in
the partition.  A small table of per-partition counts then gives every partition
its offset inside each group.  The sorted data is checkpointed so that every later
read sees the same partitions.

Exact quantiles (quartiles, medians) of large groups need no sort of all their
values: see ``order_statistics``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.session import join_stats, materialize, null_safe_filter, stored

POS = "__pos"
PART = "__part"
FIRST = "__first"
COUNT = "__cnt"
OFFSET = "__offset"

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's place within the partition in the lower 33 bits.
_PARTITION_SHIFT = 33

# Quantile sketches are off by at most 1 / ACCURACY of a group's values.
ACCURACY = 2000
# How far from a probability its bracket may end, as shares of the group.
REACH = tuple(4.0**k / ACCURACY for k in range(1, 7))
# A group of up to this many values is sorted by one task.
SMALL_GROUP = 4000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sort_with_positions(df: DataFrame, keys: Sequence[str],
                        order: Sequence[str | Column],
                        partitions: int | None = None) -> DataFrame:
    """Range-sort ``df`` by keys then order and tag each row's position."""
    n = partitions or _partitions(df)
    sort_cols = [*keys, *order]
    tagged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn(POS, F.monotonically_increasing_id()))
    return materialize(tagged).withColumn(
        PART, F.shiftright(F.col(POS), _PARTITION_SHIFT))


def partition_offsets(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key group and partition: first position, row count and offset.

    The offset is the number of rows of the same group in earlier
    partitions.  The table has at most one row per partition and group that
    meet, so it is small next to the data.
    """
    per_part = sorted_df.groupBy(*keys, PART).agg(
        F.min(POS).alias(FIRST), F.count(F.lit(1)).alias(COUNT))
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(
        Window.unboundedPreceding, -1)
    return per_part.withColumn(
        OFFSET, F.coalesce(F.sum(COUNT).over(before), F.lit(0)))


def number_rows(df: DataFrame, order: Sequence[str | Column],
                name: str = "row_id", keys: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based position in ``order`` (within ``keys``) to every row.

    Positions run 0..n-1 without gaps whatever the input partitioning.  Rows
    that tie on the order get consecutive positions in an arbitrary order.
    """
    s = sort_with_positions(df, keys, order)
    offsets = partition_offsets(s, keys)
    joined = join_stats(s, offsets, [*keys, PART], null_safe=bool(keys),
                        bounded=not keys)
    return joined.withColumn(
        name, F.col(POS) - F.col(FIRST) + F.col(OFFSET)
    ).drop(POS, PART, FIRST, COUNT, OFFSET)


def _interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between neighbouring order statistics.

    ``lo + (hi - lo) * frac``; an integral rank returns the value itself so
    that an infinite neighbour cannot turn it into NaN, and a finite value
    next to +Infinity interpolates to +Infinity.
    """
    return (F.when((frac == 0) | (lo == hi), lo)
            .otherwise(lo + (hi - lo) * frac))


def _brackets(values: DataFrame, keys: list[str], value: str,
              probs: Sequence[float]) -> DataFrame:
    """Per key group: ``__n`` values, and for probability i a range from ``__lo{i}``
    to ``__hi{i}`` that certainly holds the two order statistics around it.

    The ends are sketched quantiles to both sides of the probability.  Their
    distance covers the sketch's error and two ranks more, so it is wider in small
    groups; the widest ends are the group's least and greatest value.
    """
    asked = [min(max(p + side * r, 0.0), 1.0) for p in probs for side in (-1, 1) for r in REACH]
    width = F.expr(f"least({len(REACH) - 1}, size(filter(array({', '.join(map(repr, REACH))}), "
                   f"r -> __n * (r - {2 / ACCURACY}) < 2)))")
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, asked, ACCURACY).alias("__ends"),
    ).withColumn("__width", width).select(*keys, "__n", *[
        F.expr(f"__ends[{place * len(REACH)} + __width]").alias(f"__{'lo' if place % 2 == 0 else 'hi'}{place // 2}")
        for place in range(2 * len(probs))])


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over a group's earlier rows, without one task per
    group: the rows are cut into ranges, and each range starts from the sum of
    those before it."""
    parts = materialize(df.repartitionByRange(_partitions(df), *keys, *order)
                        .withColumn(PART, F.spark_partition_id()))
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(*keys, PART).agg(F.sum(amount).alias(COUNT)).select(
        *keys, PART, F.coalesce(F.sum(COUNT).over(before), F.lit(0)).alias(OFFSET))
    within = Window.partitionBy(*keys, PART).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    summed = parts.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return (join_stats(summed, offsets, [*keys, PART], null_safe=True)
            .withColumn(name, F.col(name) + F.col(OFFSET)).drop(PART, OFFSET))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str], name: str = "previous") -> DataFrame:
    """Add the ``columns`` of the row before, within ``keys`` and by ``order``, as
    the struct ``name``; null for the first row.

    ``lag`` would put each group into one task.  Here the rows are cut into ranges,
    and the last row of each range is carried to the group's next one.
    """
    parts = materialize(df.repartitionByRange(_partitions(df), *keys, *order)
                        .withColumn(PART, F.spark_partition_id()))
    row = F.struct(*columns)
    earlier = Window.partitionBy(*keys).orderBy(PART)
    carried = (parts.groupBy(*keys, PART).agg(F.max_by(row, F.struct(*order)).alias("__last"))
               .select(*keys, PART, F.lag("__last").over(earlier).alias("__carried")))
    within = Window.partitionBy(*keys, PART).orderBy(*order)
    return (join_stats(parts.withColumn(name, F.lag(row).over(within)), carried, [*keys, PART],
                       null_safe=True)
            .withColumn(name, F.coalesce(name, "__carried")).drop(PART, "__carried"))


def order_statistics(values: DataFrame, keys: Sequence[str], value: str,
                     probs: Sequence[float], names: Sequence[str] | None = None,
                     few_groups: bool = False, matching: Column | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per key group, interpolated linearly.

    ``values`` must hold only present values (no null or NaN).  Quantile p
    sits at 0-based rank (n-1)*p of the sorted values.  The result has the
    keys, ``n`` and one column per probability; groups without values are
    absent.  With the condition ``matching`` on a value and its group's quantiles
    it also has ``matching``, the number of values that meet the condition.

    Groups of up to ``SMALL_GROUP`` values are shuffled once and sorted whole.
    Larger ones are spread over many tasks, see ``_large_groups``; there is at most
    one of them per ``SMALL_GROUP`` values, so their keys are few.

    ``few_groups`` says that the number of groups does not grow with the data
    (one per column, say); all of them then count as large.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    keys = list(keys)
    if not keys:
        # Brackets are joined on the keys; without one that join would be a cross
        # join.  Key a single series by a constant column instead.
        raise ValueError("order_statistics needs at least one key column")
    if few_groups:
        return _large_groups(values, keys, value, probs, names, True, matching)
    large = stored(values.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                   .where(F.col("__n") > SMALL_GROUP).select(*keys))
    if large.isEmpty():
        return _small_groups(values, keys, value, probs, names, matching)
    return _small_groups(null_safe_filter(values, large, keys, keep=False),
                         keys, value, probs, names, matching).unionByName(
        _large_groups(null_safe_filter(values, large, keys, keep=True),
                      keys, value, probs, names, False, matching))


def _count_matching(beside: DataFrame, keys: list[str], names: list[str],
                    matching: Column | None) -> DataFrame:
    """One row per group from values that stand beside their group's quantiles."""
    count = F.count_if(F.lit(True) if matching is None else matching)
    found = beside.groupBy(*keys, "n", *names).agg(count.alias("matching"))
    return found.drop("matching") if matching is None else found


def _small_groups(values: DataFrame, keys: list[str], value: str, probs: Sequence[float],
                  names: list[str], matching: Column | None) -> DataFrame:
    """``order_statistics`` of groups that one task can sort."""
    group = Window.partitionBy(*keys)
    placed = values.select(*keys, value, F.count(F.lit(1)).over(group).alias("n"),
                           (F.row_number().over(group.orderBy(value)) - 1).alias("__place"))

    def value_at(rank: str) -> Column:
        return F.max(F.when(F.col("__place") == F.expr(rank), F.col(value))).over(group)

    ranks = [f"(n - 1) * {float(p)!r}D" for p in probs]
    beside = placed.select(*keys, value, "n", *[
        _interpolate(value_at(f"floor({r})"), value_at(f"ceil({r})"),
                     F.expr(f"{r} - floor({r})")).alias(name)
        for r, name in zip(ranks, names)])
    return _count_matching(beside, keys, names, matching)


def _large_groups(values: DataFrame, keys: list[str], value: str, probs: Sequence[float],
                  names: list[str], few_groups: bool, matching: Column | None) -> DataFrame:
    """``order_statistics`` without a task that holds a whole group.

    A sketch brackets every wanted rank.  A second pass counts what lies outside
    the brackets and keeps only the distinct values within them, which are a few
    thousandths of a large group; these alone are sorted.  ``values`` is read
    twice, and neither sorted nor stored.
    """
    brackets = stored(_brackets(values, keys, value, probs))
    near = join_stats(values.select(*keys, F.col(value).alias("__at")), brackets, keys,
                      null_safe=True, bounded=few_groups)
    inside = " or ".join(f"__at between __lo{i} and __hi{i}" for i in range(len(probs)))
    # Values outside count as a lump right after the bracket below them, if any.
    below = ", ".join(f"if(__hi{i} < __at, __hi{i}, null)" for i in range(len(probs)))
    counted = stored(near.selectExpr(
        *[f"`{k}`" for k in keys], "__n", f"not ({inside}) as __lump",
        f"if({inside}, __at, array_max(array({below}))) as __at")
        .groupBy(*keys, "__n", "__at", "__lump").agg(F.count(F.lit(1)).alias("__same")))
    ranked = running_totals(counted, keys, ["__at", "__lump"], "__same", "__first")

    def value_at(rank: str) -> Column:
        return F.expr(f"max(if(not __lump and {rank} between __first and __first + __same - 1, "
                      "__at, null))")

    ranks = [f"(__n - 1) * {float(p)!r}D" for p in probs]
    found = ranked.groupBy(*keys, "__n").agg(
        *[value_at(f"floor({r})").alias(f"__lo{i}") for i, r in enumerate(ranks)],
        *[value_at(f"ceil({r})").alias(f"__hi{i}") for i, r in enumerate(ranks)])
    quantiles = found.select(*keys, F.col("__n").alias("n"), *[
        _interpolate(F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.expr(f"{r} - floor({r})")).alias(name)
        for i, (r, name) in enumerate(zip(ranks, names))])
    if matching is None:
        return quantiles
    return _count_matching(join_stats(values, stored(quantiles), keys, null_safe=True,
                                      bounded=few_groups), keys, names, matching)
