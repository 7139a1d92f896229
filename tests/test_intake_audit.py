"""Intake audit jobs against the same questions asked of DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from tablesift.plans import intake_audit
from tests.oracle import assert_same

SQL_DIR = Path(intake_audit.__file__).parent

CASES = [
    ("audit_intake_table", "intake_audit_summary.sql"),
    ("missing_values", "intake_missing_values.sql"),
    ("iqr_fences", "intake_iqr_fences.sql"),
    ("outliers", "intake_outliers.sql"),
    ("duplicate_rows", "intake_duplicate_rows.sql"),
    ("whitespace_issues", "intake_whitespace_issues.sql"),
    ("mixed_types", "intake_mixed_types.sql"),
    ("column_profile", "intake_column_profile.sql"),
    ("numeric_profile", "intake_numeric_profile.sql"),
    ("completeness", "intake_completeness.sql"),
    ("duplicate_groups", "intake_duplicate_groups.sql"),
    ("duplicate_examples", "intake_duplicate_examples.sql"),
    ("missing_examples", "intake_missing_examples.sql"),
    ("outlier_examples", "intake_outlier_examples.sql"),
    ("number_intake_rows", "intake_number_rows.sql"),
    ("missing_by_column", "intake_missing_by_column.sql"),
    ("histograms", "intake_histograms.sql"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_duckdb(spark, small_dir, odd_dir, job, sql):
    text = (SQL_DIR / sql).read_text()
    for folder in (small_dir, odd_dir):
        assert_same(getattr(intake_audit, job)(spark, folder), folder, text)


def test_outliers_by_batch(spark, small_dir, odd_dir):
    from tablesift.plans import intake_groups
    text = (SQL_DIR / "intake_outliers_by_batch.sql").read_text()
    for folder in (small_dir, odd_dir):
        assert_same(intake_groups.outliers_by_batch(spark, folder), folder, text)


def test_profile_by_batch(spark, small_dir, odd_dir):
    from tablesift.plans import intake_groups
    text = (SQL_DIR / "intake_profile_by_batch.sql").read_text()
    for folder in (small_dir, odd_dir):
        assert_same(intake_groups.profile_by_batch(spark, folder), folder, text)


@pytest.mark.parametrize("job,sql", [
    ("audit_by_account", "intake_audit_by_account.sql"),
])
def test_grouped_audits_match_duckdb(spark, small_dir, odd_dir, job, sql):
    from tablesift.plans import intake_groups
    text = (SQL_DIR / sql).read_text()
    for folder in (small_dir, odd_dir):
        assert_same(getattr(intake_groups, job)(spark, folder), folder, text)
