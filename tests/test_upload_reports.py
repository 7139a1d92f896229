"""Full reports of uploads against a plain-Python reading of the files."""

from __future__ import annotations

from tablesift.plans import uploads
from tests.test_upload_findings import findings, tables


def listed(found, *kinds):
    out = []
    for (kind, k), (name, count, share, rows, values, types) in found.items():
        if kind in kinds:
            examples = {"missing": [f"Row {r}" for r in rows or []], "outlier": values,
                        "mixed_type": [f"Types found: {', '.join(types or [])}"],
                        "whitespace": ["Leading/trailing whitespace detected"]}[kind]
            out.append((k, kinds.index(kind), (name, count, share, examples)))
    return [finding for _, _, finding in sorted(out)]


def test_upload_reports(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        got = {r.file_id: r for r in uploads.upload_reports(spark, folder).collect()}
        profile = {(r.file_id, r.ordinal): tuple(r)[2:]
                   for r in uploads.upload_profile(spark, folder).collect()}
        for fid, (names, dtypes, rows) in tables(folder).items():
            report, found = got.pop(fid), findings(names, dtypes, rows)
            assert (report.total_rows, report.total_columns) == (len(rows), len(names))
            assert [tuple(f) for f in report.missing_values] == listed(found, "missing")
            assert [tuple(f) for f in report.outliers] == listed(found, "outlier")
            assert [tuple(f) for f in report.inconsistencies] == listed(
                found, "mixed_type", "whitespace")
            repeats = found.get(("duplicate", None), (None, 0, 0, []))
            assert tuple(report.duplicates) == repeats[1:4]
            assert [tuple(c) for c in report.column_stats] == [
                profile[fid, k] for k in range(len(names))]
        assert not got
