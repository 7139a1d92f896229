"""Property tests on generated small tables: counts add up, scores stay in
range, row-local repairs are idempotent, and results do not depend on how
the table is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesift.operators import clean, profile
from tablesift.operators.audit import audit
from tablesift.operators.spec import AuditSpec

SCHEMA = "row_id bigint, x double, s string"
texts = st.one_of(st.none(), st.sampled_from(["a", " a", "a ", "\ta", "", " ", "b", "a​"]))
values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6),
                   st.sampled_from([1.0, 2.0, 2.0, 3.0, float("nan"), float("inf")]))
tables = st.lists(st.tuples(values, texts), min_size=0, max_size=25)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame([(i, x, s) for i, (x, s) in enumerate(rows)], SCHEMA)


@SETTINGS
@given(rows=tables)
def test_audit_properties(spark, rows):
    df = _frame(spark, rows)
    spec = AuditSpec.from_schema(df.schema, ["x", "s"])
    a = audit(df, spec).first()
    assert 0.0 <= a.quality_score <= 100.0
    assert a.total_rows == len(rows)
    assert a == audit(df.repartition(3), spec).first()
    prof = {r.column_name: r for r in profile.column_profile(df, spec).collect()}
    for r in prof.values():
        assert r.non_null_count + r.null_count == len(rows)
    hist = profile.histograms(df, spec).collect()
    finite = [x for x, _ in rows if x is not None and x == x and abs(x) != float("inf")]
    assert sum(r.n for r in hist) == len(finite)


@SETTINGS
@given(rows=tables)
def test_row_repairs_are_idempotent(spark, rows):
    df = _frame(spark, rows)
    spec = AuditSpec.from_schema(df.schema, ["x", "s"])
    for steps, dedupe in (([("x", "drop_missing")], False), ([("s", "strip_whitespace")], False),
                          ([], True)):
        once = clean.clean_table(df, spec, steps, dedupe=dedupe, order=["row_id"],
                                 with_log=False).data
        twice = clean.clean_table(once, spec, steps, dedupe=dedupe, order=["row_id"],
                                  with_log=False).data
        key = F.col("row_id")
        assert _plain(once.orderBy(key).collect()) == _plain(twice.orderBy(key).collect())


def _plain(rows):
    """Rows as tuples with NaN spelled out, since NaN never equals itself."""
    return [tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows]
