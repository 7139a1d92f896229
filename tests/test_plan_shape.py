"""Plan checks: audits stay JVM-side, scan counts do not grow with the number
of columns, and no exact quantile holds a group in one buffer."""

from __future__ import annotations

import re

from tablesift.operators.audit import audit
from tablesift.operators.spec import AuditSpec


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _wide(spark, n_cols, tmp_path):
    cols = ", ".join(f"c{i} double" for i in range(n_cols))
    rows = [tuple(float((r * 7 + i) % 11) for i in range(n_cols)) for r in range(40)]
    path = str(tmp_path / f"wide{n_cols}")
    spark.createDataFrame(rows, cols).write.parquet(path)
    return spark.read.parquet(path)


def test_scan_count_does_not_grow_with_columns(spark, tmp_path):
    counts = []
    for n in (5, 50):
        df = _wide(spark, n, tmp_path)
        counts.append(_plan(audit(df, AuditSpec.from_schema(df.schema))).count("FileScan"))
    assert counts[0] == counts[1]


def test_audit_has_no_python_and_no_percentile(spark, small_dir):
    from tablesift.plans import intake_audit, intake_groups
    for df in (intake_audit.audit_intake_table(spark, small_dir),
               intake_groups.audit_by_account(spark, small_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan
        assert not re.search(r"\bpercentile\(", plan)


def test_scans_read_only_needed_columns(spark, small_dir):
    from tablesift.plans import intake_audit
    plan = _plan(intake_audit.whitespace_issues(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*?>)", plan)
    assert schemas and all(s.startswith("struct<status:string,region_code:string,contact:string")
                           for s in schemas)
    plan = _plan(intake_audit.mixed_types(spark, small_dir))
    assert "contact" not in "".join(re.findall(r"ReadSchema: (struct<[^\n]*?>)", plan))
