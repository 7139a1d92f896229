"""What owners are told about the cleaning of their batches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tablesift.operators.batch_clean import clean_groups
from tablesift.operators.change_text import change_text
from tablesift.operators.spec import AuditSpec
from tablesift.plans import requests
from tests.test_requests import DATA, _rows, expected


def test_sentences_of_every_action(spark):
    # Made-up rows: batch 1 has values, batch 2 has none in its number column.
    day = dt.datetime(2026, 1, 31, 8, 30, 0, 123500)
    rows = [(1, k, v, flag, at, t) for k, (v, flag, at, t) in enumerate([
        (20000000.0, True, day, " a"), (20000000.0, True, day, "b"), (3.0, False, None, "b"),
        (None, None, day.replace(microsecond=0), None)])]
    rows += [(2, 0, None, None, None, "x"), (2, 1, None, None, None, "x")]
    df = spark.createDataFrame(
        rows, "batch_id bigint, line_no bigint, n double, flag boolean, at timestamp_ntz, t string")
    spec = AuditSpec.from_schema(df.schema, ["n", "flag", "at", "t"])
    plans = spark.createDataFrame([
        (1, 7, [(1, "n", "fill_mode"), (2, "flag", "fill_mode"), (3, "at", "fill_mode"),
                (4, "t", "strip_whitespace"), (5, "t", "drop_missing"), (6, "n", "cap_outliers"),
                (7, "n", "fill_median")], True),
        (2, 8, [(1, "n", "fill_mean"), (2, "n", "fill_mode"), (3, "n", "cap_outliers"),
                (4, "n", "remove_outliers")], True)],
        "batch_id bigint, request_id bigint, "
        "steps array<struct<position:int,column_name:string,action:string>>, dedupe boolean")
    got = defaultdict(list)
    for r in clean_groups(df, spec, plans).steps.select(
            "batch_id", "step", change_text().alias("text")).orderBy("batch_id", "step").collect():
        got[r.batch_id].append(r.text)
    assert got[1] == [
        "Filled 1 missing values in n with mode (20000000.0)",
        "Filled 1 missing values in flag with mode (True)",
        "Filled 1 missing values in at with mode (2026-01-31 08:30:00.123500)",
        "Stripped whitespace from t",
        "Dropped 1 rows with missing values in t",
        "Capped 0 outliers in n to range [-4999996.25, 34999997.75]",
        "Filled 0 missing values in n with median (20000000.00)",
        "Removed 0 duplicate rows"]
    assert got[2] == [
        "Filled 2 missing values in n with mean (nan)",
        "Capped 0 outliers in n to range [nan, nan]",
        "Removed 2 rows with outliers in n",
        "Removed 0 duplicate rows"]


def test_batch_cleaning_results(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows, logs = expected(folder)
        before, after, steps = defaultdict(int), defaultdict(list), defaultdict(int)
        for r in _rows(folder, "intake_rows"):
            before[r["batch_id"]] += 1
        for r in rows:
            after[r["batch_id"]].append(r)
        for b, _ in logs:
            steps[b] += 1
        got = requests.batch_cleaning_results(spark, folder).collect()
        assert len({r.batch_id for r in got}) == len(got) > 0
        assert set(steps) <= {r.batch_id for r in got}
        for r in got:
            assert None not in r.changes_made and len(r.changes_made) == steps[r.batch_id]
            assert (r.original_rows, r.cleaned_rows) == (before[r.batch_id], len(after[r.batch_id]))
            first = sorted(after[r.batch_id], key=lambda x: x["line_no"])[:20]
            assert [p.contact for p in r.preview] == [x["contact"] for x in first]
            assert all(p.__fields__ == DATA for p in r.preview)
