"""Cleaning jobs against the same plans written in DuckDB SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from tablesift.plans import intake_clean
from tests.oracle import assert_same

SQL_DIR = Path(intake_clean.__file__).parent

CASES = [
    ("drop_missing_amount", "intake_drop_missing_amount.sql"),
    ("fill_mean_quantity", "intake_fill_mean_quantity.sql"),
    ("fill_median_amount", "intake_fill_median_amount.sql"),
    ("fill_mode_status", "intake_fill_mode_status.sql"),
    ("cap_amount_outliers", "intake_cap_amount_outliers.sql"),
    ("remove_amount_outliers", "intake_remove_amount_outliers.sql"),
    ("remove_duplicate_rows", "intake_remove_duplicate_rows.sql"),
    ("clean_fixed_plan", "intake_clean_fixed_plan.sql"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_duckdb(spark, small_dir, odd_dir, job, sql):
    text = (SQL_DIR / sql).read_text()
    for folder in (small_dir, odd_dir):
        assert_same(getattr(intake_clean, job)(spark, folder), folder, text)


def test_strip_region_whitespace_is_idempotent(spark, odd_dir):
    from pyspark.sql import functions as F

    from tablesift.functions.text import strip_ws
    once = intake_clean.strip_region_whitespace(spark, odd_dir)
    twice = once.withColumn("region_code", strip_ws(F.col("region_code")))
    assert once.exceptAll(twice).count() == 0
    rows = once.select("region_code").collect()
    raw = spark.read.parquet(f"{odd_dir}/intake_rows.parquet").select("region_code").collect()
    assert sum(r[0] is None for r in rows) == sum(r[0] is None for r in raw)


def test_export_round_trip(spark, small_dir):
    from pyspark.sql import functions as F

    from tablesift.sources.csv_export import as_text
    back = intake_clean.export_cleaned_csv(spark, small_dir)
    cleaned = as_text(intake_clean.clean_fixed_plan(spark, small_dir).drop(
        "batch_id", "line_no", "source_name"))
    assert back.count() == cleaned.count()
    assert back.exceptAll(cleaned).count() == 0
    assert back.where(F.col("region_code") == "").count() == cleaned.where(
        F.col("region_code") == "").count()


def test_preview_is_first_twenty(spark, small_dir):
    rows = intake_clean.cleaned_preview(spark, small_dir).collect()
    keys = [(r.batch_id, r.line_no) for r in rows]
    assert len(rows) == 20 and keys == sorted(keys)
    allkeys = sorted((r.batch_id, r.line_no) for r in
                     intake_clean.clean_fixed_plan(spark, small_dir).select(
                         "batch_id", "line_no").collect())
    assert keys == allkeys[:20]


def test_fixed_plan_change_log_adds_up(spark, small_dir, odd_dir):
    from pyspark.sql import functions as F
    for folder in (small_dir, odd_dir):
        log = sorted(intake_clean.fixed_plan_change_log(spark, folder).collect(),
                     key=lambda r: r.step)
        raw = spark.read.parquet(f"{folder}/intake_rows.parquet")
        assert [r.action for r in log] == ["fill_median", "strip_whitespace", "drop_missing",
                                          "remove_outliers", "yes"]
        assert log[0].rows_before == raw.count()
        for a, b in zip(log, log[1:]):
            assert a.rows_after == b.rows_before
        assert log[-1].rows_after == intake_clean.clean_fixed_plan(spark, folder).count()
        missing_amount = raw.where(F.col("amount").isNull() | F.isnan("amount")).count()
        assert log[0].affected == missing_amount and log[1].affected is None
        assert log[2].affected == raw.where(F.col("status").isNull()).count()
        for r in log[2:]:
            assert r.affected == r.rows_before - r.rows_after
        assert log[3].lower_fence is not None and log[3].upper_fence is not None
