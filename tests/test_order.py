"""Exact order statistics against plain Python, including a hot group that
holds a third of all rows and a null group key."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from tablesift.operators import order
from tablesift.operators.detect import fences, is_outside, outlier_counts
from tablesift.operators.order import order_statistics, running_totals
from tests import brute


def _data(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(300)]
    rows += [(f"g{i % 40}", rnd.uniform(-5, 5)) for i in range(560)]
    rows += [(None, float(i)) for i in range(40)]
    rows += [("one", 3.0), ("inf", float("inf")), ("inf", 1.0), ("inf", 2.0)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def _expected(rows, probs):
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    return {g: (len(vs), *[brute.quantile(sorted(vs), p) for p in probs])
            for g, vs in groups.items()}


def test_quantiles_match_python(spark):
    probs = [0.25, 0.5, 0.75]
    rows, df = _data(spark)
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in
           order_statistics(df, ["g"], "v", probs).collect()}
    exp = _expected(rows, probs)
    assert set(got) == set(exp)
    for g, e in exp.items():
        assert got[g][0] == e[0]
        for a, b in zip(got[g][1:], e[1:]):
            assert a == pytest.approx(b, rel=1e-12, abs=1e-12), (g, got[g], e)


def test_quantiles_of_many_shapes_match_python(spark):
    """Groups of 1 to 30,000 values, spread over partitions in sorted order, with
    ties, gaps and long tails: more than a sketch keeps exactly."""
    rnd = random.Random(11)
    shapes = [lambda i: float(i), lambda i: float(i % 7), lambda i: rnd.gauss(0, 1) ** 9,
              lambda i: 0.0 if i % 3 else float(-i), lambda i: float("-inf") if i % 2 else 1e300]
    rows = [(f"{s}-{n}", shape(i)) for s, shape in enumerate(shapes)
            for n in (1, 2, 3, 4, 5, 9, 40, 300, 2100, 30_000) for i in range(n)]
    probs = [0.25, 0.5, 0.75, 0.0, 1.0, 0.999]
    df = spark.createDataFrame(rows, "g string, v double").repartitionByRange(6, "v")
    exp = _expected(rows, probs)
    got = {r[0]: tuple(r[1:]) for r in order_statistics(df, ["g"], "v", probs).collect()}
    assert set(got) == set(exp)
    for g, e in exp.items():
        assert got[g] == pytest.approx(e, rel=1e-12, nan_ok=True), g


def test_only_values_near_the_ranks_are_kept(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(order, "running_totals",
                        lambda df, *a: kept.append(df.count()) or running_totals(df, *a))
    df = spark.range(200_000).select(F.lit("all").alias("g"), F.rand(3).alias("v"))
    order_statistics(df, ["g"], "v", [0.25, 0.75]).collect()
    assert kept[0] < 0.02 * 200_000


def test_small_groups_need_no_brackets(spark, monkeypatch):
    """Only groups too large for one task are ranked across tasks."""
    ranked = []
    monkeypatch.setattr(order, "running_totals", lambda df, *a: ranked.extend(
        r.g for r in df.select("g").distinct().collect()) or running_totals(df, *a))
    df = spark.range(9000).select(F.when(F.col("id") < 6000, "large").otherwise(
        (F.col("id") % 700).cast("string")).alias("g"), F.rand(5).alias("v"))
    assert order_statistics(df, ["g"], "v", [0.5]).count() == 701
    assert ranked == ["large"]


def test_values_outside_the_fences_are_counted_with_them(spark):
    """Small, large, single-valued and null groups, compared with a separate count."""
    rnd = random.Random(13)
    sizes = {"large": order.SMALL_GROUP + 1, "small": order.SMALL_GROUP, "few": 5, "one": 1, None: 60}
    rows = [(g, 1, rnd.gauss(0, 1) ** 3) for g, n in sizes.items() for _ in range(n)]
    rows += [("same", 1, 7.0)] * 9 + [("infinite", 1, v) for v in (1.0, 2.0, 3.0, 4.0, 5.0, float("inf"))]
    df = spark.createDataFrame(rows, "g string, __ord int, __v double")
    apart = outlier_counts(df, fences(df, ["g"]), ["g"])
    together = fences(df, ["g"], counted=True)
    assert together.count() == len(sizes) + 2
    assert sorted(map(str, together.select(*apart.columns).collect())) == sorted(map(str, apart.collect()))
    found = {r.g: r.issue_count for r in together.collect()}
    assert found["large"] > 0 and found[None] > 0 and found["infinite"] == 1 and found["same"] == 0


def test_nothing_lies_outside_infinite_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "v double")
    nan = float("nan")
    assert df.where(is_outside(df["v"], nan, nan)).count() == 0
