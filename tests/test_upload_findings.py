"""Findings and profiles of uploads against a plain-Python reading of the files."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest

from tablesift.plans import uploads
from tablesift.sources.uploads import unique_names
from tests import brute
from tests.test_uploads import _rows, expected_acceptance, expected_csv_tables


def tables(folder):
    """file_id -> (names, dtypes, rows of (kind, text) or None)."""
    out = {}
    for fid, (names, dtypes, rows) in expected_csv_tables(folder).items():
        out[fid] = names, dtypes, [[None if v is None else (None, v) for v in r] for r in rows]
    accepted = expected_acceptance(folder)
    grids = defaultdict(dict)
    for c in _rows(folder, "sheet_cells"):
        if c["sheet"] == 0 and accepted.get(c["file_id"]) == ("xlsx", None):
            grids[c["file_id"]][c["row_index"], c["col_index"]] = (c["kind"], c["text"])
    for fid, grid in grids.items():
        width = max(k for _, k in grid) + 1
        names = unique_names([grid.get((0, k), (None, None))[1] for k in range(width)])
        rows = [[grid.get((r, k)) for k in range(width)]
                for r in range(1, max(r for r, _ in grid) + 1)]
        dtypes = []
        for column in zip(*rows):
            kinds = {v[0] for v in column if v is not None}
            full = None not in column
            dtypes.append("int64" if full and kinds == {"int"} else
                          "float64" if kinds <= {"int", "float"} else
                          "bool" if full and kinds == {"bool"} else
                          "datetime64" if kinds == {"datetime"} else "object")
        out[fid] = names, dtypes, rows
    return out


def share(part, whole):
    return round(part / whole * 100, 2)


def findings(names, dtypes, rows):
    out = {}
    for k, (name, dtype) in enumerate(zip(names, dtypes)):
        column = [r[k] for r in rows]
        present = [(i, v) for i, v in enumerate(column) if v is not None]
        gone = [i for i, v in enumerate(column) if v is None]
        if gone:
            out["missing", k] = (name, len(gone), share(len(gone), len(rows)), gone[:5], None, None)
        if dtype in ("int64", "float64") and len(present) > 3:
            numbers = [(i, float(v[1])) for i, v in present]
            ordered = sorted(v for _, v in numbers)
            q1, q3 = brute.quantile(ordered, 0.25), brute.quantile(ordered, 0.75)
            far = [(i, v) for i, v in numbers
                   if v < q1 - 1.5 * (q3 - q1) or v > q3 + 1.5 * (q3 - q1)]
            if far:
                out["outlier", k] = (name, len(far), share(len(far), len(present)),
                                     [i for i, _ in far[:5]],
                                     [round(v * 100) / 100 for _, v in far[:5]], None)
        kinds = Counter(v[0] for _, v in present if v[0] is not None)
        if len(kinds) > 1 and set(kinds) != {"int", "float"}:
            out["mixed_type", k] = (name, len(kinds), share(
                len(present) - max(kinds.values()), len(present)), None, None, list(kinds))
        pads = sum(brute.padded(v[1]) for _, v in present
                   if v[0] == "str" or (v[0] is None and dtype == "object"))
        if pads:
            out["whitespace", k] = (name, pads, share(pads, len(present)), None, None, None)
    seen, again = set(), []
    for i, row in enumerate(rows):
        content = tuple(None if v is None else float(v[1]) if t in ("int64", "float64") else v
                        for v, t in zip(row, dtypes))
        if content in seen:
            again.append(i)
        seen.add(content)
    if again:
        out["duplicate", None] = (None, len(again), share(len(again), len(rows)), again[:10],
                                  None, None)
    return out


def test_upload_issues(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        got = defaultdict(dict)
        for r in uploads.upload_issues(spark, folder).collect():
            assert (r.kind, r.ordinal) not in got[r.file_id]
            got[r.file_id][r.kind, r.ordinal] = (r.column_name, r.issue_count, r.percentage,
                                                 r.example_rows, r.example_values, r.kinds)
        for fid, table in tables(folder).items():
            assert got.pop(fid, {}) == findings(*table), fid
        assert not got


def test_upload_profile(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        got = {(r.file_id, r.ordinal): tuple(r)[2:]
               for r in uploads.upload_profile(spark, folder).collect()}
        for fid, (names, dtypes, rows) in tables(folder).items():
            for k, (name, dtype) in enumerate(zip(names, dtypes)):
                present = [r[k] for r in rows if r[k] is not None]
                found = got.pop((fid, k))
                numeric = dtype in ("int64", "float64")
                values = [float(v[1]) for v in present] if numeric else present
                assert found[:5] == (name, dtype, len(present), len(rows) - len(present),
                                     len(set(values))), (fid, k)
                stats = (None,) * 5
                if numeric and values:
                    stats = (statistics.fmean(values),
                             statistics.stdev(values) if len(values) > 1 else None,
                             min(values), max(values), statistics.median(values))
                assert found[5:] == tuple(
                    None if s is None else pytest.approx(s, abs=0.0051) for s in stats), (fid, k)
        assert not got
