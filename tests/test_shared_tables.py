"""Audits of the events and documents tables against DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from tablesift.plans import shared_tables
from tests.oracle import assert_same

SQL_DIR = Path(shared_tables.__file__).parent


@pytest.mark.parametrize("job,sql", [
    ("audit_documents_table", "documents_audit_summary.sql"),
])
def test_matches_duckdb(spark, medium_dir, odd_dir, job, sql):
    text = (SQL_DIR / sql).read_text()
    for folder in (medium_dir, odd_dir):
        assert_same(getattr(shared_tables, job)(spark, folder), folder, text)
