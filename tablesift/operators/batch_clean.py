"""Per-group cleaning plans, run for all groups at once.

Every group (load batch) may carry its own ordered plan.  The plans are
data, not code: iteration k applies the k-th step of every plan that has
one.  Within an iteration each group's statistic for its step (mean,
median, fences or mode of whichever column the step names) comes from one
grouped aggregate over all groups, is joined back behind a size check, and
the step's fill, clip, strip or filter is one projection that picks the
step's column by name.  The rows are checkpointed after each iteration, so
the lineage stays short however long the plans are, and the loop runs as
many times as the longest plan has steps - not once per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablesift.functions.numbers import round_even
from tablesift.operators import detect
from tablesift.operators.change_text import plain_value
from tablesift.operators.clean import remove_duplicates, stripped
from tablesift.operators.order import order_statistics
from tablesift.operators.spec import AuditSpec
from tablesift.session import join_stats, materialize, null_safe_filter

QUANTILE_ACTIONS = ("fill_median", "cap_outliers", "remove_outliers")
ROW_ACTIONS = ("drop_missing", "remove_outliers")

CHANGE_COLUMNS = [
    "batch_id", "request_id", "step", "column_name", "action", "affected",
    "fill_value", "lower_fence", "upper_fence", "rows_before", "rows_after",
]


@dataclass
class GroupCleanResult:
    data: DataFrame
    changes: DataFrame
    # The changes with the cells missing before each step and the mode as plain text.
    steps: DataFrame


def _pick(spec: AuditSpec, columns: Sequence[str], make) -> Column:
    """CASE over the step's column name, one branch per listed column."""
    expr = None
    for c in columns:
        cond = F.col("__col") == c
        expr = F.when(cond, make(c)) if expr is None else expr.when(cond, make(c))
    return expr if expr is not None else F.lit(None)


def _slot(spec: AuditSpec, c: str) -> str:
    """Which field of the mode probe carries column ``c``."""
    return f"s{spec.ordinal(c)}"


def numeric_as_double(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Numeric data columns as double, NaN as null."""
    return df.select(*[spec.numeric_value(c).alias(c) if c in spec.numeric
                       else F.col(c) for c in df.columns])


def clean_groups(df: DataFrame, spec: AuditSpec, plans: DataFrame,
                 key: str = "batch_id", order: Sequence[str] = ("line_no",)
                 ) -> GroupCleanResult:
    """Apply each group's plan to its rows; groups without a plan pass.

    ``plans`` has ``key``, ``request_id``, ``steps`` (ordered array of
    structs with column_name and action, runnable steps only) and
    ``dedupe``.  Returns the surviving rows (numeric columns as double) and
    the change log.
    """
    spark = df.sparkSession
    rows = numeric_as_double(df, spec)
    spec = AuditSpec.from_schema(rows.schema, spec.columns)
    numeric = [c for c in spec.columns if isinstance(spec.dtype(c), NumericType)]

    def step_at(k: int) -> DataFrame:
        return plans.where(F.size("steps") >= k).select(
            key, "request_id",
            F.col("steps")[k - 1]["column_name"].alias("__col"),
            F.col("steps")[k - 1]["action"].alias("__act"))

    def tagged_rows(step: DataFrame) -> DataFrame:
        """The rows of groups with a step, with the step, its column's value
        (if numeric) and whether that is missing; read several times, so kept."""
        active = null_safe_filter(rows, step.select(key), [key], keep=True)
        target = _pick(spec, numeric, lambda c: F.col(c))
        missing = _pick(spec, spec.columns, lambda c: spec.missing(c))
        return join_stats(active, step, [key], how="inner").withColumn(
            "__t", target).withColumn("__m", F.coalesce(missing, F.lit(False))).persist()

    # A plan for a group without rows has nothing to clean or to log.  The rows kept
    # for the first step tell which groups with steps have rows; plans that only
    # remove duplicates are checked when those are counted.
    plans = materialize(plans.where(F.col(key).isNotNull()))
    first = tagged_rows(step_at(1))
    has_steps = F.size("steps") > 0
    plans = materialize(plans.where(~has_steps).unionByName(plans.where(has_steps).join(
        first.select(key).distinct(), key, "left_semi")))
    # Which actions occur at each step position: a few rows, read once, so
    # that each iteration computes only the statistics its steps need.
    positions = plans.select(F.posexplode("steps").alias("__k", "__s")).select(
        (F.col("__k") + 1).alias("__k"), F.col("__s.action").alias("__a")).distinct()
    by_position: dict[int, set[str]] = {}
    for r in positions.collect():
        by_position.setdefault(r["__k"], set()).add(r["__a"])
    longest = max(by_position, default=0)
    if not longest:
        first.unpersist()
    logs = []
    # Rows of groups without a k-th step are set aside before iteration k
    # and passed through untouched, so each iteration rewrites only the
    # rows that still have steps to run.
    parked = []

    for k in range(1, longest + 1):
        step = step_at(k)
        actions = by_position.get(k, set())
        parked.append(null_safe_filter(rows, step.select(key), [key], keep=False))
        staged = tagged = first if k == 1 else tagged_rows(step)

        stats = step.select(key)
        if "fill_mean" in actions:
            means = tagged.where(F.col("__act") == "fill_mean").groupBy(key).agg(
                F.avg("__t").alias("__mean"))
            stats = stats.join(means, key, "left")
        if actions & set(QUANTILE_ACTIONS):
            vals = tagged.where(F.col("__act").isin(*QUANTILE_ACTIONS)
                                & F.col("__t").isNotNull()).select(key, "__t")
            q = order_statistics(vals, [key], "__t", [0.25, 0.5, 0.75],
                                 names=["__q1", "__med", "__q3"])
            iqr = F.col("__q3") - F.col("__q1")
            q = q.select(key, "__med",
                         (F.col("__q1") - iqr * detect.IQR_FACTOR).alias("__lo"),
                         (F.col("__q3") + iqr * detect.IQR_FACTOR).alias("__hi"))
            stats = stats.join(q, key, "left")
        if "fill_mode" in actions:
            probe = F.struct(*[
                F.when(F.col("__col") == c, F.col(c)).alias(_slot(spec, c))
                for c in spec.columns])
            counted = tagged.where((F.col("__act") == "fill_mode") & ~F.col("__m")
                                   ).groupBy(key, probe.alias("__probe")).agg(
                F.count(F.lit(1)).alias("__n"))
            modes = counted.groupBy(key).agg(F.min(F.struct(
                (-F.col("__n")).alias("__neg"), F.col("__probe").alias("__v"))
            ).alias("__best")).select(key, F.col("__best.__v").alias("__mode"))
            stats = stats.join(modes, key, "left")
        for name in ("__mean", "__med", "__lo", "__hi"):
            if name not in stats.columns:
                stats = stats.withColumn(name, F.lit(None).cast("double"))
        if "__mode" not in stats.columns:
            stats = stats.withColumn("__mode", F.lit(None))
        tagged = join_stats(tagged, stats, [key], how="left")

        act = F.col("__act")
        t = F.col("__t")
        outside = t.isNull() | (t < F.col("__lo")) | (t > F.col("__hi"))
        mode_present = F.col("__mode").isNotNull() if "fill_mode" in actions else F.lit(False)
        runs = F.when(act == "fill_mode", mode_present).otherwise(act.isNotNull())
        removed = (((act == "drop_missing") & F.col("__m"))
                   | ((act == "remove_outliers") & outside))
        changed = (F.when(act.isin("fill_mean", "fill_median", "fill_mode"),
                          F.col("__m") & F.coalesce(
                              F.when(act == "fill_mean", F.col("__mean").isNotNull())
                               .when(act == "fill_median", F.col("__med").isNotNull())
                               .otherwise(mode_present), F.lit(False)))
                   .when(act == "cap_outliers", t.isNotNull() & detect.is_outside(
                       t, F.col("__lo"), F.col("__hi")))
                   .otherwise(removed))
        tagged = materialize(tagged.withColumn("__runs", F.coalesce(runs, F.lit(False)))
                             .withColumn("__removed", F.coalesce(removed, F.lit(False)))
                             .withColumn("__changed", F.coalesce(changed, F.lit(False))))

        fill_text = (F.when(act == "fill_mean", round_even(F.col("__mean"), 2).cast("string"))
                     .when(act == "fill_median", round_even(F.col("__med"), 2).cast("string")))
        plain_mode = F.lit(None).cast("string")
        if "fill_mode" in actions:
            mode_text = _pick(spec, spec.columns, lambda c: _as_text(
                spec, c, F.col("__mode")[_slot(spec, c)]))
            fill_text = fill_text.when(act == "fill_mode", mode_text)
            plain_mode = F.when(act == "fill_mode", _pick(spec, spec.columns, lambda c: _plain(
                spec, c, F.col("__mode")[_slot(spec, c)])))
        fence = act.isin("cap_outliers", "remove_outliers")
        counts = tagged.groupBy(key).agg(
            F.max(F.col("__runs").cast("int")).alias("__ran"),
            F.count_if(F.col("__changed")).alias("affected"),
            F.count_if(F.col("__m")).alias("missing"),
            F.first(plain_mode, ignorenulls=True).alias("mode"),
            F.first(fill_text, ignorenulls=True).alias("fill_value"),
            F.first(F.when(fence, round_even(F.col("__lo"), 2)), ignorenulls=True).alias("lower_fence"),
            F.first(F.when(fence, round_even(F.col("__hi"), 2)), ignorenulls=True).alias("upper_fence"),
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(~F.col("__removed")).alias("rows_after"))
        # A group that an earlier step emptied still runs its steps, on no rows;
        # only a mode has nothing to fill with there.
        log = step.withColumnsRenamed({"__col": "column_name", "__act": "action"}).join(
            counts, key, "left").fillna(0, ["affected", "missing", "rows_before", "rows_after"])
        ran = F.coalesce(F.col("__ran") == 1, F.col("action") != "fill_mode")
        logs.append(log.where(ran).select(
            key, "request_id", F.lit(k).alias("__k"), "column_name", "action",
            F.when(F.col("action") == "strip_whitespace", F.lit(None))
             .otherwise(F.col("affected")).cast("bigint").alias("affected"),
            "fill_value", "lower_fence", "upper_fence",
            F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
            "missing", "mode"))
        staged.unpersist()

        outputs = []
        for c in rows.columns:
            if c not in spec.columns:
                outputs.append(F.col(c))
                continue
            col = F.col(c)
            mine = F.col("__col") == c
            expr = col
            if c in numeric:
                lo, hi = F.col("__lo"), F.col("__hi")
                expr = (F.when(mine & (act == "fill_mean"), F.coalesce(col, F.col("__mean")))
                        .when(mine & (act == "fill_median"), F.coalesce(col, F.col("__med")))
                        .when(mine & (act == "cap_outliers") & detect.is_outside(col, lo, hi),
                              F.when(col < lo, lo).when(col > hi, hi).otherwise(col))
                        .otherwise(expr))
            if "fill_mode" in actions:
                expr = F.when(mine & (act == "fill_mode") & col.isNull(),
                              F.col("__mode")[_slot(spec, c)]).otherwise(expr)
            if c in spec.padded_checked:
                expr = F.when(mine & (act == "strip_whitespace"), stripped(spec, c)).otherwise(expr)
            outputs.append(expr.alias(c))
        rows = tagged.where(~F.col("__removed")).select(*outputs)

    for done_rows in parked:
        rows = done_rows.unionByName(rows)

    # Executed steps are numbered 1, 2, ... per group in plan order; a
    # skipped fill (no value to fill with) takes no number.
    step_order = Window.partitionBy(key).orderBy("__k")
    executed = None
    for log in logs:
        executed = log if executed is None else executed.unionByName(log)
    if executed is None:
        executed = spark.createDataFrame([], f"{key} bigint, request_id bigint, __k int, "
                                             "column_name string, action string, "
                                             "affected bigint, fill_value string, "
                                             "lower_fence double, upper_fence double, "
                                             "rows_before bigint, rows_after bigint, "
                                             "missing bigint, mode string")
    executed = materialize(executed.withColumn(
        "step", F.row_number().over(step_order).cast("int")))
    done = executed.groupBy(key).agg(F.max("step").alias("__done"))

    dedupe_keys = plans.where(F.col("dedupe")).select(key, "request_id", has_steps.alias("__steps"))
    flagged = rows.join(dedupe_keys.select(key), key, "left_semi")
    rest = rows.join(dedupe_keys.select(key), key, "left_anti")
    kept = remove_duplicates(flagged, spec, list(order), by=[key], copies="__copies")
    counts = kept.groupBy(key).agg(F.sum("__copies").alias("rows_before"),
                                   F.count(F.lit(1)).alias("rows_after"))
    # Steps may have removed all rows of a group; without steps it never had any.
    dedupe_log = (dedupe_keys.join(counts, key, "left").join(done, key, "left")
                  .where(F.col("__steps") | F.col("rows_before").isNotNull())
                  .select(key, "request_id",
                          (F.coalesce(F.col("__done"), F.lit(0)) + 1).cast("int").alias("step"),
                          F.lit("remove_duplicates").alias("column_name"),
                          F.lit("yes").alias("action"),
                          (F.coalesce(F.col("rows_before"), F.lit(0))
                           - F.coalesce(F.col("rows_after"), F.lit(0))).cast("bigint").alias("affected"),
                          F.lit(None).cast("string").alias("fill_value"),
                          F.lit(None).cast("double").alias("lower_fence"),
                          F.lit(None).cast("double").alias("upper_fence"),
                          F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
                          F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after")))
    changes = executed.drop("__k").unionByName(
        dedupe_log, allowMissingColumns=True)
    data = rest.unionByName(kept.select(*rows.columns))
    steps = changes.select(F.col(key).alias("batch_id"), *CHANGE_COLUMNS[1:], "missing", "mode")
    return GroupCleanResult(data, steps.select(*CHANGE_COLUMNS), steps)


def _plain(spec: AuditSpec, c: str, value: Column) -> Column:
    """A fill value in full, as people write it."""
    return value["text"] if c in spec.cells else plain_value(value, spec.dtype(c))


def _as_text(spec: AuditSpec, c: str, value: Column) -> Column:
    """A fill value as text; numbers rounded half to even at two decimals."""
    if c in spec.numeric:
        return round_even(value.cast("double"), 2).cast("string")
    if c in spec.cells:
        return value["text"]
    return value.cast("string")

