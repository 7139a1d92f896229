"""Streaming jobs end equal to the same jobs run on the table at rest, and a
restart from saved progress changes nothing."""

from __future__ import annotations

import math

from tablesift.plans import intake_clean, streams, uploads
from tablesift.sources import uploads as sources
from tablesift.streaming import jobs


def _rows(df, digits=6):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, digits)
        if isinstance(v, dict):
            return tuple(sorted(v.items()))
        if isinstance(v, list):
            return tuple(v)
        return v
    return sorted((tuple(norm(x) for x in r.asDict(recursive=True).values())
                   for r in df.collect()), key=repr)


def test_dedup_matches_batch(spark, small_dir):
    assert _rows(streams.stream_dedup_intake(spark, small_dir)) == _rows(
        intake_clean.remove_duplicate_rows(spark, small_dir))


def test_audit_uploads_matches_batch(spark, small_dir):
    assert _rows(streams.stream_audit_uploads(spark, small_dir)) == _rows(
        uploads.audit_uploaded_files(spark, small_dir))


def test_uploads_are_split_once_as_they_arrive(spark, small_dir, monkeypatch):
    """The audits and the quarantine share the split bodies."""
    bodies = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            bodies.add(part.num_rows)
            yield part

    split = sources.split_csv_bodies
    monkeypatch.setattr(sources, "split_csv_bodies",
                        lambda files: split(files.mapInArrow(counted, files.schema)))
    assert streams.stream_audit_uploads(spark, small_dir).count() > 0
    files = spark.read.parquet(f"{small_dir}/upload_files.parquet")
    assert bodies.value == files.where("lower(file_name) like '%.csv'").count()


def test_clean_stream_matches_rules(spark, odd_dir):
    from pyspark.sql import functions as F

    from tablesift.functions.text import strip_ws
    rows = spark.read.parquet(f"{odd_dir}/intake_rows.parquet")
    kept = rows.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    expected = kept.select(*[strip_ws(F.col(c)).alias(c)
                             if c in ("status", "region_code", "contact") else F.col(c)
                             for c in rows.columns])
    assert _rows(streams.stream_clean_intake(spark, odd_dir)) == _rows(expected)


def test_counts_survive_restart(spark, odd_dir):
    from pyspark.sql import functions as F
    ckpt, out = jobs.new_run_folders(spark, "test-counts")
    jobs.run_to_end(jobs.intake_counts_stream(spark, odd_dir, ckpt, out))
    first = _rows(jobs.intake_counts_result(spark, out))
    jobs.run_to_end(jobs.intake_counts_stream(spark, odd_dir, ckpt, out))
    assert _rows(jobs.intake_counts_result(spark, out)) == first
    rows = spark.read.parquet(f"{odd_dir}/intake_rows.parquet")
    expected = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    got = {r[0]: r[1] for r in first}
    assert got == {r.batch_id: r.rows for r in expected.collect()}
