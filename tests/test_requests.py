"""Cleaning-request jobs against a plain-Python run of the same plans."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tablesift.operators.batch_clean import clean_groups
from tablesift.operators.spec import AuditSpec
from tablesift.plans import requests
from tests import brute

DATA = ["account_ref", "amount", "quantity", "status", "region_code", "contact",
        "ordered_at", "is_priority", "code"]
NUMERIC = ["account_ref", "amount", "quantity"]
TEXT = ["status", "region_code", "contact", "code"]
ACTIONS = ["drop_missing", "fill_mean", "fill_median", "fill_mode", "cap_outliers",
           "remove_outliers", "strip_whitespace"]


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _options(text):
    if not text.lstrip().startswith("{"):
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("cleaning_options"), dict):
        return None
    return obj["cleaning_options"]


def _reason(key, value):
    if key == "remove_duplicates":
        return None if value == "yes" else "dedup_off"
    if key not in DATA:
        return "unknown_column"
    if value not in ACTIONS:
        return "unknown_action"
    if value in ("fill_mean", "fill_median", "cap_outliers", "remove_outliers") and key not in NUMERIC:
        return "wrong_type"
    if value == "strip_whitespace" and key not in TEXT:
        return "wrong_type"
    return None


def _median(vals):
    return brute.quantile(sorted(vals), 0.5)


def _fences(vals):
    s = sorted(vals)
    q1, q3 = brute.quantile(s, 0.25), brute.quantile(s, 0.75)
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def _strip(c, v):
    if v is None:
        return None
    if c == "code":
        return {"kind": v["kind"], "text": v["text"].strip(brute.WHITESPACE)
                if v["kind"] == "str" and v["text"] is not None else v["text"]}
    return v.strip(brute.WHITESPACE)


def _key(v):
    return tuple(sorted(v.items())) if isinstance(v, dict) else v


def expected(folder):
    rows = defaultdict(list)
    for r in _rows(folder, "intake_rows"):
        r = dict(r)
        for c in NUMERIC:
            v = r[c]
            r[c] = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
        rows[r["batch_id"]].append(r)
    latest = {}
    for q in _rows(folder, "clean_requests"):
        opts = _options(q["options"])
        if opts is None:
            continue
        k = (q["submitted_at"], q["request_id"])
        if q["batch_id"] not in latest or k > latest[q["batch_id"]][0]:
            latest[q["batch_id"]] = (k, q["request_id"], opts)
    out_rows, logs = [], {}
    for b, data in rows.items():
        if b not in latest:
            out_rows += data
            continue
        _, rid, opts = latest[b]
        step = 0
        for col, act in opts.items():
            if col == "remove_duplicates" or _reason(col, act):
                continue
            before = len(data)
            present = [r[col] for r in data if r[col] is not None]
            entry = dict(affected=None, fill=None, lo=None, hi=None)
            if act == "drop_missing":
                data = [r for r in data if r[col] is not None]
                entry["affected"] = before - len(data)
            elif act in ("fill_mean", "fill_median"):
                stat = (sum(present) / len(present) if act == "fill_mean" else _median(present)) if present else None
                n = sum(1 for r in data if r[col] is None) if stat is not None else 0
                if stat is not None:
                    for r in data:
                        if r[col] is None:
                            r[col] = stat
                entry["affected"], entry["fill"] = n, None if stat is None else round(stat, 2)
            elif act == "fill_mode":
                if not present:
                    continue
                counts = Counter(_key(v) for v in present)
                best = min(counts, key=lambda v: (-counts[v], v))
                value = dict(best) if isinstance(best, tuple) else best
                n = 0
                for r in data:
                    if r[col] is None:
                        r[col] = value
                        n += 1
                entry["affected"] = n
            elif act in ("cap_outliers", "remove_outliers"):
                lo, hi = _fences(present) if present else (None, None)
                entry["lo"], entry["hi"] = lo, hi
                if act == "cap_outliers":
                    n = 0
                    for r in data:
                        v = r[col]
                        if v is not None and lo is not None and (v < lo or v > hi):
                            r[col] = lo if v < lo else hi
                            n += 1
                    entry["affected"] = n
                else:
                    data = [r for r in data if r[col] is not None and lo is not None and lo <= r[col] <= hi]
                    entry["affected"] = before - len(data)
            elif act == "strip_whitespace":
                for r in data:
                    r[col] = _strip(col, r[col])
            step += 1
            logs[(b, step)] = (col, act, entry["affected"], before, len(data), entry["lo"], entry["hi"])
        if opts.get("remove_duplicates") == "yes":
            before = len(data)
            best = {}
            for r in data:
                k = tuple(_key(r[c]) for c in DATA)
                if k not in best or r["line_no"] < best[k]["line_no"]:
                    best[k] = r
            data = list(best.values())
            step += 1
            logs[(b, step)] = ("remove_duplicates", "yes", before - len(data), before, len(data), None, None)
        out_rows += data
    return out_rows, logs


def test_clean_intake_batches_and_log(spark, medium_dir):
    exp_rows, exp_logs = expected(medium_dir)
    got = requests.clean_intake_batches(spark, medium_dir).collect()

    def norm(r):
        return tuple((round(r[c], 6) if isinstance(r[c], float) else _key(r[c]))
                     for c in ["batch_id", "line_no"] + DATA)

    assert sorted(map(norm, (r.asDict(recursive=True) for r in got)), key=repr) == \
        sorted(map(norm, exp_rows), key=repr)
    log = {(r.batch_id, r.step): (r.column_name, r.action, r.affected, r.rows_before,
                                  r.rows_after, r.lower_fence, r.upper_fence)
           for r in requests.clean_change_log(spark, medium_dir).collect()}
    assert set(log) == set(exp_logs)
    for k, v in exp_logs.items():
        g = log[k]
        assert g[:5] == v[:5], (k, g, v)
        for a, b in zip(g[5:], v[5:]):
            assert (a is None and b is None) or abs(a - b) <= 0.0051, (k, g, v)


def test_plan_step_warnings(spark, medium_dir):
    batches = {r["batch_id"] for r in _rows(medium_dir, "intake_rows")}
    exp = set()
    seen = set()
    for q in _rows(medium_dir, "clean_requests"):
        if q["request_id"] in seen:
            continue
        seen.add(q["request_id"])
        opts = _options(q["options"])
        if opts is None:
            exp.add((q["request_id"], None, None, None, "unparsable"))
        if q["batch_id"] not in batches:
            exp.add((q["request_id"], None, None, None, "unknown_batch"))
        for i, (k, v) in enumerate((opts or {}).items(), start=1):
            reason = _reason(k, v if isinstance(v, str) else json.dumps(v))
            if reason:
                exp.add((q["request_id"], i, k, v if isinstance(v, str) else json.dumps(v), reason))
    got = {(r.request_id, r.position, r.column_name, r.action, r.reason)
           for r in requests.plan_step_warnings(spark, medium_dir).collect()}
    assert got == exp


def test_cleaning_log_reads_the_rows_twice(spark):
    """Once for the first step and once to remove duplicates, whatever the plans ask;
    plans without rows or without a batch are not logged, emptied batches are."""
    seen = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    cells = [(1, 1, 5.0), (1, 2, None), (2, 1, None), (2, 2, None), (3, 1, 7.0), (3, 2, 7.0),
             (4, 1, 1.0), (None, 1, 2.0)]
    source = spark.createDataFrame(cells, "batch_id long, line_no long, amount double")
    df = source.mapInArrow(counted, source.schema)
    drop, fill = (1, "amount", "drop_missing"), (2, "amount", "fill_median")
    plans = spark.createDataFrame(
        [(1, 10, [drop, fill], False), (2, 20, [drop], True), (3, 30, [], True),
         (8, 80, [drop], True), (9, 90, [], True), (None, 99, [drop], True)],
        "batch_id long, request_id long, "
        "steps array<struct<position:int,column_name:string,action:string>>, dedupe boolean")
    result = clean_groups(df, AuditSpec.from_schema(df.schema, ["amount"]), plans)
    log = sorted(tuple(r) for r in result.changes.select(
        "batch_id", "step", "action", "affected", "rows_before", "rows_after").collect())
    assert seen.value <= 2 * len(cells)
    assert log == [(1, 1, "drop_missing", 1, 2, 1), (1, 2, "fill_median", 0, 1, 1),
                   (2, 1, "drop_missing", 2, 2, 0), (2, 2, "yes", 0, 0, 0),
                   (3, 1, "yes", 1, 2, 1)]
    assert sorted(map(tuple, result.data.collect()), key=str) == [
        (1, 1, 5.0), (3, 1, 7.0), (4, 1, 1.0), (None, 1, 2.0)]
