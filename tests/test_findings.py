"""Findings carry the same examples as the evidence jobs; odd column names work."""

from __future__ import annotations

from collections import defaultdict

from tablesift.operators.audit import audit
from tablesift.operators.clean import clean_table
from tablesift.operators.spec import AuditSpec
from tablesift.plans import intake_audit


def _expected(spark, folder):
    shown = defaultdict(list)
    for r in intake_audit.missing_examples(spark, folder).orderBy("rank").collect():
        shown["missing", r.column_name].append(f"{r.batch_id}:{r.line_no}")
    for r in intake_audit.outlier_examples(spark, folder).orderBy("rank").collect():
        shown["outlier", r.column_name].append(r.value)
    for r in intake_audit.mixed_types(spark, folder).collect():
        shown["mixed_type", r.column_name] = r.kinds
    return shown


def _read(kind, examples):
    return [float(e) for e in examples] if kind == "outlier" else examples


def test_issues_and_report_show_the_evidence(spark, small_dir):
    expected = _expected(spark, small_dir)
    issues = intake_audit.intake_issues(spark, small_dir).collect()
    assert [(r.ordinal, r.kind) for r in issues] == sorted((r.ordinal, r.kind) for r in issues)
    report = intake_audit.intake_report(spark, small_dir).first()
    for rows in (issues, report.issues):
        assert {(r.kind, r.column_name): _read(r.kind, r.examples)
                for r in rows if r.kind != "whitespace"} == expected
    repeats = intake_audit.duplicate_examples(spark, small_dir).orderBy("rank").collect()
    assert [tuple(p) for p in report.duplicates.positions] == [
        (r.batch_id, r.line_no) for r in repeats]


def test_approximate_outliers_agree_with_exact_ones(spark, small_dir):
    exact = {r.column_name: r.issue_count for r in intake_audit.outliers(spark, small_dir).collect()}
    for r in intake_audit.approx_outlier_counts(spark, small_dir).collect():
        assert abs(r.issue_count - exact.get(r.column_name, 0)) <= 0.01 * r.n


def test_column_names_with_dots(spark):
    rows = [(k, float(k % 3), " a" if k % 2 else None) for k in range(8)] + [(8, 900.0, "b")]
    df = spark.createDataFrame(rows + [(9, 900.0, "b")], "id int, `v.1` double, `t.x` string")
    spec = AuditSpec.from_schema(df.schema, ["v.1", "t.x"])
    found = audit(df, spec).first()
    assert (found.missing_cells, found.outlier_cells, found.duplicate_rows) == (4, 2, 3)
    steps = [("t.x", "drop_missing"), ("v.1", "fill_median"), ("t.x", "strip_whitespace")]
    cleaned = clean_table(df, spec, steps, dedupe=True, order=["id"]).data
    assert sorted(tuple(r) for r in cleaned.collect()) == [
        (1, 1.0, "a"), (3, 0.0, "a"), (5, 2.0, "a"), (8, 900.0, "b")]
