"""Upload jobs against a plain-Python reading of the ingest and audit rules."""

from __future__ import annotations

import csv
import io
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tablesift.plans import uploads
from tablesift.sources.uploads import NA_TOKENS
from tests import brute

INT = re.compile(r"[+-]?[0-9]+")
FLOAT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _names(header):
    out, seen = [], {}
    for k, h in enumerate(header):
        name = h if h != "" else f"Unnamed: {k}"
        n = seen.get(name, 0)
        seen[name] = n + 1
        out.append(name if n == 0 else f"{name}.{n}")
    return out


def _split(body):
    if body is None:
        return [], []
    if body.startswith("﻿"):
        body = body[1:]
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    return (rows[0], rows[1:]) if rows else ([], [])


def _fmt(name):
    low = name.lower()
    for ext in ("csv", "xlsx", "xls"):
        if low.endswith("." + ext):
            return ext
    return None


def expected_acceptance(folder):
    cells = _rows(folder, "sheet_cells")
    has_data = {c["file_id"] for c in cells if c["sheet"] == 0 and c["row_index"] > 0}
    out = {}
    for f in _rows(folder, "upload_files"):
        fmt = _fmt(f["file_name"])
        reason = None
        if fmt is None:
            reason = "unsupported_type"
        elif fmt == "xls":
            reason = "not_decoded"
        elif fmt == "csv":
            header, recs = _split(f["body"])
            if not recs:
                reason = "empty"
            elif max(len(r) for r in recs) > len(header):
                reason = "malformed"
        elif f["file_id"] not in has_data:
            reason = "empty"
        out[f["file_id"]] = (fmt, reason)
    return out


def expected_csv_tables(folder):
    """file_id -> (names, dtypes, rows of values)."""
    acc = expected_acceptance(folder)
    out = {}
    for f in _rows(folder, "upload_files"):
        fmt, reason = acc[f["file_id"]]
        if fmt != "csv" or reason:
            continue
        header, recs = _split(f["body"])
        names = _names(header)
        rows = []
        for r in recs:
            vals = [r[i] if i < len(r) else None for i in range(len(names))]
            rows.append([None if v is None or v == "" or v in NA_TOKENS else v for v in vals])
        dtypes = []
        for i in range(len(names)):
            col = [r[i] for r in rows]
            present = [v for v in col if v is not None]
            missing = len(present) < len(col)
            if not missing and all(INT.fullmatch(v) for v in present):
                dtypes.append("int64")
            elif all(FLOAT.fullmatch(v) for v in present):
                dtypes.append("float64")
            elif not missing and all(v in ("True", "False") for v in present):
                dtypes.append("bool")
            else:
                dtypes.append("object")
        out[f["file_id"]] = (names, dtypes, rows)
    return out


def _audit_table(cols, rows, numeric, text, kinds_of):
    n, c = len(rows), len(cols)
    m = sum(1 for r in rows for v in r if v is None)
    missing_cols = sum(1 for i in range(c) if any(r[i] is None for r in rows))
    o = sum(brute.outlier_count([float(r[i]) for r in rows if r[i] is not None])
            for i in range(c) if numeric[i])
    d = n - len({tuple(r) for r in rows})
    i_pad = sum(1 for i in range(c) if any(brute.padded(t) for t in text[i]))
    i_mix = sum(1 for i in range(c) if len(kinds_of[i]) > 1
                and kinds_of[i] != {"int", "float"})
    inc = i_pad + i_mix
    s = brute.score(n, c, m, o, d, inc)
    return (n, c, m, o, d, inc, m + o + d + inc, c - missing_cols, s, brute.grade(s))


def test_upload_acceptance(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        exp = expected_acceptance(folder)
        got = uploads.upload_acceptance(spark, folder).collect()
        assert len(got) == len(exp)
        for r in got:
            assert r.reason == exp[r.file_id][1], (r.file_name, r.reason)
            assert r.accepted == (r.reason is None)


def test_ingest_csv_uploads(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        exp = expected_csv_tables(folder)
        got = defaultdict(dict)
        for r in uploads.ingest_csv_uploads(spark, folder).collect():
            got[r.file_id][(r.row_id, r.ordinal)] = (r.column_name, r.dtype, r.value)
        assert set(got) == set(exp)
        for fid, (names, dtypes, rows) in exp.items():
            cells = {(ri, i): (names[i], dtypes[i], v)
                     for ri, row in enumerate(rows) for i, v in enumerate(row)}
            assert got[fid] == cells, fid


def test_audit_uploaded_csv_files(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        got = {r.file_id: tuple(r)[2:] for r in
               uploads.audit_uploaded_files(spark, folder).collect()}
        for fid, (names, dtypes, rows) in expected_csv_tables(folder).items():
            numeric = [t in ("int64", "float64") for t in dtypes]
            keyed = [[float(v) if numeric[i] and v is not None else v
                      for i, v in enumerate(r)] for r in rows]
            text = [[r[i] for r in rows] if dtypes[i] == "object" else []
                    for i in range(len(names))]
            exp = _audit_table(names, keyed, numeric, text, [set()] * len(names))
            assert got[fid] == exp, fid


def test_workbook_audit(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        acc = expected_acceptance(folder)
        cells = {}
        for c in _rows(folder, "sheet_cells"):
            if c["sheet"] == 0 and acc.get(c["file_id"], (None, "x")) == ("xlsx", None):
                cells[(c["file_id"], c["row_index"], c["col_index"])] = (c["kind"], c["text"])
        by_file = defaultdict(dict)
        for (fid, r, k), v in cells.items():
            by_file[fid][(r, k)] = v
        got = {r.file_id: tuple(r)[2:] for r in
               uploads.audit_uploaded_files(spark, folder).collect()}
        for fid, grid in by_file.items():
            last_row = max(r for r, _ in grid)
            last_col = max(k for _, k in grid)
            c = last_col + 1
            rows = [[grid.get((r, k)) for k in range(c)] for r in range(1, last_row + 1)]
            kinds = [{v[0] for v in (row[i] for row in rows) if v is not None} for i in range(c)]
            numeric = [k <= {"int", "float"} for k in kinds]
            keyed = [[None if v is None else (float(v[1]) if numeric[i] else v)
                      for i, v in enumerate(r)] for r in rows]
            text = [[v[1] for v in (row[i] for row in rows) if v is not None and v[0] == "str"]
                    for i in range(c)]
            exp = _audit_table(list(range(c)), keyed, numeric, text, kinds)
            assert got[fid] == exp, fid


def test_lexical_mixed_types(spark, medium_dir):
    exp = {}
    for fid, (names, dtypes, rows) in expected_csv_tables(medium_dir).items():
        for i, name in enumerate(names):
            if dtypes[i] != "object":
                continue
            order, counts = [], Counter()
            for r in rows:
                v = r[i]
                if v is None:
                    continue
                k = ("int" if INT.fullmatch(v) else "float" if FLOAT.fullmatch(v)
                     else "bool" if v in ("True", "False") else "str")
                if k not in counts:
                    order.append(k)
                counts[k] += 1
            if len(counts) > 1 and set(counts) != {"int", "float"}:
                total = sum(counts.values())
                pct = round((total - max(counts.values())) / total * 100, 2)
                exp[(fid, name)] = (len(counts), pct, order)
    got = {(r.file_id, r.column_name): (r.issue_count, r.percentage, list(r.kinds))
           for r in uploads.lexical_mixed_types(spark, medium_dir).collect()}
    assert got == exp


def test_ingest_workbooks(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        acc = expected_acceptance(folder)
        grid = defaultdict(dict)
        for c in _rows(folder, "sheet_cells"):
            if c["sheet"] == 0 and acc.get(c["file_id"]) == ("xlsx", None):
                grid[c["file_id"]][(c["row_index"], c["col_index"])] = (c["kind"], c["text"])
        exp = {}
        for fid, cells in grid.items():
            last_row = max(r for r, _ in cells)
            last_col = max(k for _, k in cells)
            header = [cells[(0, k)][1] if (0, k) in cells else None for k in range(last_col + 1)]
            seen, names = {}, []
            for k, h in enumerate(header):
                base = h if h is not None else f"Unnamed: {k}"
                n = seen.get(base, 0)
                seen[base] = n + 1
                names.append(base if n == 0 else f"{base}.{n}")
            for r in range(1, last_row + 1):
                for k in range(last_col + 1):
                    kind, text = cells.get((r, k), (None, None))
                    exp[(fid, r - 1, k)] = (names[k], kind, text)
        got = {(r.file_id, r.row_id, r.ordinal): (r.column_name, r.kind, r.value)
               for r in uploads.ingest_workbooks(spark, folder).collect()}
        assert got == exp
