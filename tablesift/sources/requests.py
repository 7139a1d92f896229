"""Cleaning requests: JSON options naming ordered (column, action) steps.

``options`` is ``{"analysis_id": ..., "cleaning_options": {column: action}}``
and the key order is the step order.  Requests whose options are not a JSON
object holding an object ``cleaning_options`` are unparsable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.operators.clean import (
    ACTIONS,
    DEDUPE_KEY,
    DEDUPE_ON,
    NUMERIC_ACTIONS,
)
from tablesift.sources.reports import is_json_object

OPTIONS_SCHEMA = "analysis_id string, cleaning_options map<string,string>"


def parsable(options: Column) -> Column:
    inner = F.from_json(options, OPTIONS_SCHEMA)["cleaning_options"]
    return is_json_object(options) & inner.isNotNull()


def parse_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``ok`` and, when ok, their ordered ``entries``
    (array of key/value structs)."""
    distinct = requests.dropDuplicates(["request_id"])
    ok = parsable(F.col("options"))
    parsed = F.from_json(F.col("options"), OPTIONS_SCHEMA)
    return distinct.select(
        "request_id", "batch_id", "submitted_at", "options", ok.alias("ok"),
        F.when(ok, F.map_entries(parsed["cleaning_options"])).alias("entries"))


def step_reason(key: Column, value: Column, columns: Sequence[str],
                numeric: Sequence[str], text: Sequence[str]) -> Column:
    """The first reason a (key, value) step cannot run, or null."""
    known_col = key.isin(*columns)
    known_act = value.isin(*ACTIONS)
    wrong = ((value.isin(*NUMERIC_ACTIONS) & ~key.isin(*numeric))
             | ((value == "strip_whitespace") & ~key.isin(*text)))
    return (F.when(key == DEDUPE_KEY,
                   F.when(F.coalesce(value != DEDUPE_ON, F.lit(True)), "dedup_off"))
            .when(~known_col, "unknown_column")
            .when(F.coalesce(~known_act, F.lit(True)), "unknown_action")
            .when(wrong, "wrong_type"))


def step_rows(parsed: DataFrame, columns: Sequence[str], numeric: Sequence[str],
              text: Sequence[str]) -> DataFrame:
    """One row per key of every parsable request, with its 1-based position
    and the reason it cannot run (null when it can)."""
    steps = parsed.where(F.col("ok")).select(
        "request_id", "batch_id", "submitted_at",
        F.posexplode("entries").alias("pos", "e"))
    return steps.select(
        "request_id", "batch_id", "submitted_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.key").alias("column_name"), F.col("e.value").alias("action"),
        step_reason(F.col("e.key"), F.col("e.value"), columns, numeric, text
                    ).alias("reason"))


def latest_plans(parsed: DataFrame, steps: DataFrame) -> DataFrame:
    """Per batch, the latest parsable request (latest submitted_at, then the
    larger request_id) as an ordered array of runnable steps and a
    deduplication flag."""
    pick = parsed.where(F.col("ok")).groupBy("batch_id").agg(F.max(F.struct(
        "submitted_at", "request_id")).alias("__p")).select(
        "batch_id", F.col("__p.request_id").alias("request_id"))
    runnable = steps.where(F.col("reason").isNull()).join(
        pick, ["batch_id", "request_id"], "left_semi")
    plain = runnable.where(F.col("column_name") != DEDUPE_KEY)
    grouped = plain.groupBy("batch_id", "request_id").agg(F.array_sort(
        F.collect_list(F.struct("position", "column_name", "action"))).alias("steps"))
    dedupe = runnable.where(F.col("column_name") == DEDUPE_KEY).select(
        "batch_id", "request_id", F.lit(True).alias("dedupe"))
    plans = pick.join(grouped, ["batch_id", "request_id"], "left").join(
        dedupe, ["batch_id", "request_id"], "left")
    return plans.select(
        "batch_id", "request_id",
        F.coalesce(F.col("steps"), F.array().cast(
            "array<struct<position:int,column_name:string,action:string>>")).alias("steps"),
        F.coalesce(F.col("dedupe"), F.lit(False)).alias("dedupe"))
