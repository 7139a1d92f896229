"""Cleaned uploads against a plain-Python cleaning of the same files."""

from __future__ import annotations

import csv
import statistics
from pathlib import Path

import pytest

from tablesift.operators.cell_audit import audit_cells, cell_issues
from tablesift.operators.cell_clean import clean_cells
from tablesift.plans import uploads
from tablesift.sources.uploads import csv_audit_cells, csv_cells, split_uploads
from tests import brute
from tests.test_upload_findings import tables


def cleaned(dtypes, rows):
    """{row_id: [number or text]} of one table, (kind, text) told apart."""
    columns = []
    for dtype, column in zip(dtypes, zip(*rows)):
        if dtype in ("int64", "float64"):
            numbers = [None if v is None else float(v[1]) for v in column]
            present = [v for v in numbers if v is not None]
            middle = statistics.median(present) if present else None
            columns.append([middle if v is None else v for v in numbers])
        else:
            columns.append([
                (v[0], v[1].strip(brute.WHITESPACE))
                if v is not None and (v[0] == "str" or (v[0] is None and dtype == "object")) else v
                for v in column])
    out, seen = {}, set()
    for row_id, row in enumerate(zip(*columns)):
        if row not in seen:
            out[row_id] = row
        seen.add(row)
    return out


def test_clean_uploaded_files(spark, medium_dir, odd_dir, tmp_path):
    for folder in (medium_dir, odd_dir):
        got = {}
        for r in uploads.clean_uploaded_files(spark, folder).collect():
            got[r.file_id, r.row_id, r.ordinal] = (r.column_name, r.number, r.text)
        for fid, (names, dtypes, rows) in tables(folder).items():
            for row_id, row in cleaned(dtypes, rows).items():
                for k, value in enumerate(row):
                    numeric = dtypes[k] in ("int64", "float64")
                    assert got.pop((fid, row_id, k)) == (
                        names[k], value if numeric else None,
                        None if numeric or value is None else value[1]), (fid, row_id, k)
        assert not got


def test_cleaned_files_read_back(spark, small_dir, tmp_path):
    uploads.write_cleaned_uploads(spark, small_dir, str(tmp_path / "out"))
    written = {int(p.parent.name.split("=")[1]): p for p in Path(tmp_path, "out").glob("*/part-*")}
    expected = tables(small_dir)
    assert set(written) == set(expected) and expected
    for fid, (names, dtypes, rows) in expected.items():
        with open(written[fid], newline="") as f:
            header, *lines = csv.reader(f)
        assert header == names
        want = list(cleaned(dtypes, rows).values())
        assert len(lines) == len(want)
        for line, row in zip(lines, want):
            for field, value in zip(line, row):
                if isinstance(value, float):
                    assert float(field) == value
                else:
                    assert field == ("" if value is None else value[1])


@pytest.fixture
def long_ids(spark):
    """Ids made up for the test that are one double but two whole numbers."""
    body = "id,x\n9007199254740992,a\n9007199254740993,a\n9007199254740993, a\n"
    files = spark.createDataFrame([(1, "ids.csv", body)], "file_id bigint, file_name string, body string")
    return csv_audit_cells(csv_cells(split_uploads(files)))


def test_neighbouring_long_ids_are_no_duplicates(long_ids):
    assert audit_cells(long_ids).head()["duplicate_rows"] == 0
    assert cell_issues(long_ids).where("kind = 'duplicate'").isEmpty()
    rows = clean_cells(long_ids).select("row_id").distinct().collect()
    assert {r[0] for r in rows} == {0, 1}
