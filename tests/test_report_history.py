"""Report histories against plain Python."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tablesift.operators.order import with_previous


def columns(report):
    return {e["column"] for field in ("missing_values", "outliers", "inconsistencies")
            for e in report.get(field) or []}


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_previous_row_across_partitions(spark, rows):
    """One group holds half of all rows; a null group is a group of its own."""
    df = spark.range(rows).select(
        F.when(F.col("id") % 2 == 0, "busy").when(F.col("id") % 7 != 0, (F.col("id") % 400).cast(
            "string")).alias("g"), F.col("id").alias("at"))
    last, want = {}, {}
    for r in df.collect():
        want[r.at] = last.get(r.g)
        last[r.g] = r.at
    found = with_previous(df.repartition(5), ["g"], ["at"], ["at"]).collect()
    assert {r.at: r.previous and r.previous.at for r in found} == want
    assert len(found) == rows
