"""Properties that must hold whatever the data: histograms against NumPy,
gap-free numbering, grouped audits equal to audits of each group alone,
sketch error bounds, and independence from partitioning."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablesift.operators.audit import audit
from tablesift.operators.spec import AuditSpec
from tablesift.plans import intake_audit, intake_groups
from tablesift.sources.tables import INTAKE_DATA
from tests import brute


def _column(folder, name):
    return pq.read_table(os.path.join(folder, "intake_rows.parquet"),
                         columns=[name]).column(0).to_pylist()


def _numpy_hist(values):
    finite = np.array([v for v in values if v is not None and math.isfinite(v)], dtype=float)
    if finite.size == 0:
        return np.zeros(20, dtype=int)
    counts, _ = np.histogram(finite, bins=20)
    return counts


def test_histograms_match_numpy(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        got = {}
        for r in intake_audit.histograms(spark, folder).collect():
            got.setdefault(r.column_name, [0] * 20)[r.bin] = r.n
        for c in ("account_ref", "amount", "quantity"):
            vals = [None if v is None else float(v) for v in _column(folder, c)]
            assert got[c] == list(_numpy_hist(vals)), c


def test_histograms_by_batch_sum_to_finite_counts(spark, medium_dir):
    rows = intake_groups.histograms_by_batch(spark, medium_dir)
    sums = {(r.batch_id, r.column_name): r.s for r in rows.groupBy(
        "batch_id", "column_name").agg(F.sum("n").alias("s"), F.count("*").alias("bins")
                                       ).where(F.col("bins") == 20).collect()}
    df = spark.read.parquet(f"{medium_dir}/intake_rows.parquet")
    for c in ("account_ref", "amount", "quantity"):
        exp = df.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
                       & ~F.col(c).cast("double").isin(float("inf"), float("-inf"))
                       ).groupBy("batch_id").count().collect()
        for r in exp:
            assert sums[(r.batch_id, c)] == r["count"]


def test_numbering_is_gap_free_and_ordered(spark, odd_dir):
    df = intake_audit.number_intake_rows(spark, odd_dir)
    rows = sorted((r.row_id, r.batch_id, r.line_no) for r in df.collect())
    assert [r[0] for r in rows] == list(range(len(rows)))
    keys = [(r[1], r[2]) for r in rows]
    assert keys == sorted(keys)


def test_numbering_ignores_partitioning(spark, odd_dir):
    from collections import defaultdict

    from tablesift.operators.order import number_rows
    df = spark.read.parquet(f"{odd_dir}/intake_rows.parquet").select("batch_id", "line_no")

    def ids(frame):
        out = defaultdict(list)
        for r in number_rows(frame, ["batch_id", "line_no"]).collect():
            out[(r.batch_id, r.line_no)].append(r.row_id)
        return {k: sorted(v) for k, v in out.items()}

    # Whole copies share a position pair; they get the same set of ids
    # whichever order they come in.
    assert ids(df) == ids(df.repartition(7, "line_no"))


def test_batch_audit_equals_separate_audits(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/intake_rows.parquet")
    spec = AuditSpec.from_schema(df.schema, INTAKE_DATA)
    grouped = {r.batch_id: tuple(r)[2:] for r in
               intake_groups.audit_intake_by_batch(spark, small_dir).collect()}
    for b in list(grouped)[:3]:
        alone = audit(df.where(F.col("batch_id") == b), spec).first()
        assert tuple(alone) == grouped[b]


def test_hot_account_audit_equals_its_rows_alone(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/intake_rows.parquet")
    spec = AuditSpec.from_schema(df.schema, INTAKE_DATA)
    hot = df.groupBy("account_ref").count().orderBy(F.desc("count")).first().account_ref
    grouped = {r.account_ref: tuple(r)[1:] for r in
               intake_groups.audit_by_account(spark, small_dir).collect()}
    assert tuple(audit(df.where(F.col("account_ref") == hot), spec).first()) == grouped[hot]
    assert None in grouped
    nulls = audit(df.where(F.col("account_ref").isNull()), spec).first()
    assert tuple(nulls) == grouped[None]


def test_audit_ignores_partitioning(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/intake_rows.parquet")
    spec = AuditSpec.from_schema(df.schema, INTAKE_DATA)
    assert audit(df, spec).collect() == audit(df.repartition(5), spec).collect()


def test_approx_distinct_within_five_percent(spark, medium_dir):
    exact = {r.column_name: r.unique_count for r in
             intake_audit.column_profile(spark, medium_dir).collect()}
    for r in intake_audit.approx_distinct_counts(spark, medium_dir).collect():
        u = exact[r.column_name]
        assert abs(r.estimate - u) <= 0.05 * u
        assert (r.estimate == 0) == (u == 0)


def test_approx_fences_within_rank_bound(spark, medium_dir):
    for r in intake_audit.approx_iqr_fences(spark, medium_dir).collect():
        vals = sorted(float(v) for v in _column(medium_dir, r.column_name)
                      if v is not None and not (isinstance(v, float) and math.isnan(v)))
        n = len(vals)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n


def test_score_stays_in_range_and_grades(spark):
    from pyspark.sql import Row

    from tablesift.functions.scoring import grade, quality_score
    cases = [(0, 0, 0, 0, 0, 0), (10, 21, 0, 0, 0, 21), (10, 5, 50, 0, 0, 0),
             (4, 2, 1, 1, 1, 1), (100, 1, 0, 0, 0, 2)]
    df = spark.createDataFrame([Row(n=a, c=b, m=c, o=d, d=e, i=f) for a, b, c, d, e, f in cases])
    out = df.select(quality_score(*[F.col(x) for x in "ncmodi"]).alias("s")).withColumn(
        "g", grade(F.col("s"))).collect()
    for (n, c, m, o, d, i), r in zip(cases, out):
        assert 0.0 <= r.s <= 100.0
        assert r.s == brute.score(n, c, m, o, d, i)
        assert r.g == brute.grade(r.s)
