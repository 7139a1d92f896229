"""Golden tests on small tables built here, covering the audit and cleaning
rules and their edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablesift.operators import clean, detect, profile
from tablesift.operators.audit import audit, audit_parts
from tablesift.operators.spec import AuditSpec

# Made-up people for the test: padded names, gaps, a repeated row and one
# far-out age and pay.
PEOPLE = [
    (0, "Ann", 30.0, 50.0, "Oslo"),
    (1, " Bob", None, 52.0, "Rome"),
    (2, "Cy", 35.0, None, "Oslo"),
    (3, "Di ", 28.0, 48.0, None),
    (4, "Ann", 30.0, 50.0, "Oslo"),
    (5, "Ed", 120.0, 51.0, "Rome"),
    (6, "Bob", None, 52.0, "Rome"),
    (7, "Flo", 32.0, 500.0, "Lima"),
    (8, "Gus", 31.0, 49.0, "Lima"),
    (9, "Di ", 28.0, 48.0, None),
]
COLS = ["name", "age", "pay", "city"]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(PEOPLE, "row_id bigint, name string, age double, pay double, city string")


@pytest.fixture(scope="module")
def spec(people):
    return AuditSpec.from_schema(people.schema, COLS)


def test_people_audit(people, spec):
    row = audit(people, spec).first()
    assert (row.total_rows, row.total_columns, row.missing_cells, row.outlier_cells,
            row.duplicate_rows, row.inconsistencies, row.total_issues,
            row.clean_columns) == (10, 4, 5, 2, 2, 1, 10, 1)
    # 100 - 3.75 - 1 - 5 - 5 = 85.25, which rounds half to even to 85.2.
    assert (row.quality_score, row.grade) == (85.2, "Good")


def test_people_findings(people, spec):
    issues = {(r.kind, r.column_name): (r.issue_count, r.percentage)
              for r in audit_parts(people, spec).issues().collect()}
    assert issues == {
        ("missing", "age"): (2, 20.0), ("missing", "pay"): (1, 10.0),
        ("missing", "city"): (2, 20.0), ("outlier", "age"): (1, 12.5),
        ("outlier", "pay"): (1, 11.11), ("whitespace", "name"): (3, 30.0)}


def test_people_fences_and_profile(people, spec):
    fences = {r["__ord"]: (r.lower_fence, r.upper_fence) for r in
              detect.fences(detect.numeric_values(people, spec)).collect()}
    assert fences == {1: (24.625, 37.625), 2: (44.5, 56.5)}
    stats = {r["__ord"]: tuple(r)[1:] for r in profile.numeric_profile(people, spec).collect()}
    assert stats[1] == (41.75, 31.7, 28.0, 120.0, 30.5)
    assert stats[2] == (100.0, 150.01, 48.0, 500.0, 50.0)
    uniq = {r.column_name: r.unique_count for r in profile.column_profile(people, spec).collect()}
    assert uniq == {"name": 8, "age": 6, "pay": 6, "city": 3}


def test_people_age_histogram(people, spec):
    bins = {r.bin: r.n for r in profile.histograms(people, spec).where(
        F.col("column_name") == "age").collect()}
    assert bins[0] == 6 and bins[1] == 1 and bins[19] == 1
    assert sum(bins.values()) == 8 and len(bins) == 20


def _clean(people, spec, steps, dedupe=False):
    return clean.clean_table(people, spec, steps, dedupe=dedupe, order=["row_id"])


def test_people_cleaning(people, spec):
    def ages(steps):
        return {r.row_id: r.age for r in _clean(people, spec, steps).data.collect()}

    assert len(ages([("age", "drop_missing")])) == 8
    assert ages([("age", "fill_mean")])[1] == 41.75
    assert ages([("age", "fill_median")])[6] == 30.5
    assert ages([("age", "fill_mode")])[1] == 28.0
    cities = {r.row_id: r.city for r in _clean(people, spec, [("city", "fill_mode")]).data.collect()}
    assert cities[3] == "Oslo"
    capped = ages([("age", "cap_outliers")])
    assert capped[5] == 37.625 and capped[1] is None
    assert sorted(ages([("age", "remove_outliers")])) == [0, 2, 3, 4, 7, 8, 9]


def test_dedupe_runs_last(people, spec):
    for steps in ([("name", "strip_whitespace")], []):
        out = _clean(people, spec, steps, dedupe=True).data
        ids = sorted(r.row_id for r in out.collect())
        assert ids == ([0, 1, 2, 3, 5, 7, 8] if steps else [0, 1, 2, 3, 5, 6, 7, 8])


def test_statistics_follow_earlier_steps(people, spec):
    pay = {r.row_id: r.pay for r in _clean(
        people, spec, [("pay", "fill_mean"), ("age", "drop_missing")]).data.collect()}
    assert pay[2] == 100.0
    pay = {r.row_id: r.pay for r in _clean(
        people, spec, [("age", "drop_missing"), ("pay", "fill_mean")]).data.collect()}
    assert math.isclose(pay[2], 796 / 7)


def test_invalid_steps_are_skipped(people, spec):
    result = _clean(people, spec, [("nope", "drop_missing"), ("name", "fill_mean"),
                                   ("age", "Drop_Missing")])
    assert result.data.count() == 10
    assert [s[2] for s in result.skipped] == ["unknown_column", "wrong_type", "unknown_action"]


def _edge(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id bigint, x double")
    return df, AuditSpec.from_schema(df.schema, ["x"])


@pytest.mark.parametrize("values,outliers", [
    ([1.0, 2.0, 100.0], 0),                 # three values: no outlier check
    ([1.0, 2.0, 3.0, 100.0], 1),
    ([1.0, 2.0, 3.0, 4.0, 7.0], 0),         # 7 lies on the upper fence
    ([5.0, 5.0, 5.0, 5.0, 6.0], 1),         # zero IQR
])
def test_outlier_edges(spark, values, outliers):
    df, spec = _edge(spark, values)
    assert audit(df, spec).first().outlier_cells == outliers


def test_quartiles_interpolate(spark):
    df, spec = _edge(spark, [1.0, 2.0, 3.0, 100.0])
    row = detect.fences(detect.numeric_values(df, spec)).first()
    assert (row.q1, row.q3) == (1.75, 27.25)
    capped = {r.row_id: r.x for r in clean.clean_table(df, spec, [("x", "cap_outliers")]).data.collect()}
    assert capped[3] == 65.5


def test_constant_and_empty_histograms(spark):
    df, spec = _edge(spark, [5.0, 5.0, 5.0, 5.0])
    bins = {r.bin: (r.lower_edge, r.n) for r in profile.histograms(df, spec).collect()}
    assert bins[0][0] == 4.5 and bins[10][1] == 4 and sum(n for _, n in bins.values()) == 4
    df, spec = _edge(spark, [None, None])
    bins = {r.bin: (r.lower_edge, r.upper_edge, r.n) for r in profile.histograms(df, spec).collect()}
    assert bins[0][0] == 0.0 and math.isclose(bins[19][1], 1.0) and all(b[2] == 0 for b in bins.values())


def test_nan_is_missing_and_equal(spark):
    df, spec = _edge(spark, [1.0, float("nan"), None, float("nan")])
    row = audit(df, spec).first()
    assert (row.missing_cells, row.duplicate_rows) == (3, 1)
    stats = profile.numeric_profile(df, spec).first()
    assert stats.std is None and stats.mean == 1.0


def test_all_null_column(spark):
    df, spec = _edge(spark, [None, None, None])
    assert profile.numeric_profile(df, spec).count() == 0
    for action in ("fill_mean", "fill_median", "fill_mode"):
        out = clean.clean_table(df, spec, [("x", action)]).data
        assert out.where(F.col("x").isNotNull()).count() == 0
    assert clean.clean_table(df, spec, [("x", "remove_outliers")]).data.count() == 0


def test_no_rows_scores_zero(spark):
    df, spec = _edge(spark, [])
    row = audit(df, spec).first()
    assert (row.total_rows, row.missing_cells, row.quality_score, row.grade) == (0, 0, 0.0, "Poor")
    empty = spark.createDataFrame([(0, 0)], "n bigint, c int")
    from tablesift.functions.scoring import quality_score
    assert empty.select(quality_score(F.col("n"), F.col("c"), F.lit(0), F.lit(0), F.lit(0),
                                      F.lit(0))).first()[0] == 0.0


def test_padded_text_clamps_to_zero(spark):
    cols = [f"t{i}" for i in range(21)]
    df = spark.createDataFrame([tuple(" a" for _ in cols)], ", ".join(f"{c} string" for c in cols))
    row = audit(df, AuditSpec.from_schema(df.schema)).first()
    assert (row.inconsistencies, row.quality_score, row.grade) == (21, 0.0, "Poor")


def test_whitespace_code_points(spark):
    from tablesift.functions.text import WHITESPACE, strip_ws
    assert len(WHITESPACE) == 29
    rows = [(f"{ch}a{ch}",) for ch in WHITESPACE] + [("a b",), ("a​",), ("﻿a",), ("",)]
    df = spark.createDataFrame(rows, "s string")
    spec = AuditSpec.from_schema(df.schema)
    pads = detect.base_counts(df, spec).first()["__pad0"]
    assert pads == 29
    assert {r[0] for r in df.select(strip_ws(F.col("s"))).collect()} >= {"a", "a b", "a​", ""}


def test_cell_kinds(spark):
    cells = [(0, ("int", "1")), (1, ("str", "x")), (2, ("int", "2")), (3, ("float", "2.5")),
             (4, None)]
    df = spark.createDataFrame(cells, "row_id bigint, code struct<kind:string,text:string>")
    spec = AuditSpec.from_schema(df.schema, ["code"])
    kinds = detect.kind_counts(df, spec, order=["row_id"])
    row = detect.mixed_type_issues(kinds, spec).first()
    assert (row.issue_count, row.percentage, list(row.kinds)) == (3, 50.0, ["int", "str", "float"])
    assert audit(df, spec).first().inconsistencies == 1


def test_lexical_mode_on_plain_text(spark):
    df = spark.createDataFrame([(0, "1"), (1, "x"), (2, "2"), (3, "2.5"), (4, None)],
                               "row_id bigint, code string")
    plain = AuditSpec.from_schema(df.schema, ["code"])
    assert detect.kind_counts(df, plain) is None
    spec = AuditSpec.from_schema(df.schema, ["code"], lexical=True)
    row = detect.mixed_type_issues(detect.kind_counts(df, spec, order=["row_id"]), spec).first()
    assert (row.issue_count, row.percentage, list(row.kinds)) == (3, 50.0, ["int", "str", "float"])
    numbers = spark.createDataFrame([(0, "1"), (1, "2.5")], "row_id bigint, code string")
    spec = AuditSpec.from_schema(numbers.schema, ["code"], lexical=True)
    assert detect.mixed_type_issues(detect.kind_counts(numbers, spec), spec).count() == 0


def test_approximate_distinct_counts(people, spec):
    exact = {r.column_name: r.unique_count for r in profile.column_profile(people, spec).collect()}
    approx = {r.column_name: r.unique_count
              for r in profile.column_profile(people, spec, exact=False).collect()}
    assert approx == exact


def test_sketched_audit_on_request(people, spec):
    exact = audit(people, spec).first()
    sketched = audit(people, spec, exact=False).first()
    assert sketched.total_rows == exact.total_rows
    assert sketched.missing_cells == exact.missing_cells
    assert sketched.outlier_cells == 2


def test_report_round_trip(spark, people, spec, tmp_path):
    from tablesift.operators.report import (
        ReportNotStored,
        append_reports,
        build_reports,
        read_report,
    )
    store = str(tmp_path / "reports")
    reports = build_reports(audit_parts(people, spec), people, "people.csv")
    written = append_reports(spark, reports, store).collect()
    assert len(written) == 1 and written[0].quality_score == 85.2
    assert append_reports(spark, reports, store).count() == 0
    back = read_report(spark, store, written[0].id).first()
    assert back.source == "people.csv" and back.total_rows == 10
    assert {i.kind for i in back.issues} == {"missing", "outlier", "whitespace"}
    with pytest.raises(ReportNotStored):
        read_report(spark, store, "no-such-id")
