"""Python workers, which Spark reuses, keep little memory between tasks."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablesift.llm.toxicity import train_toxicity_model


def _held(spark) -> dict[int, float]:
    """MB that each Python worker holds, idle ones too."""
    def run(batches):
        for _ in batches:
            found = {}
            for status in Path("/proc").glob("[0-9]*/status"):
                try:
                    text = status.read_text()
                except OSError:     # has ended meanwhile
                    continue
                if f"PPid:\t{os.getppid()}\n" in text:
                    found[int(status.parent.name)] = int(
                        re.search(r"RssAnon:\s+(\d+)", text)[1]) / 1024
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.float64())],
                names=["pid", "mb"])
    rows = spark.range(0, 1, 1, 1).mapInArrow(run, "pid bigint, mb double").collect()
    return {r.pid: r.mb for r in rows}


@pytest.mark.skipif(not Path("/proc/self/status").exists(), reason="needs Linux to read a process's memory")
def test_training_leaves_no_memory_behind(spark):
    # Made-up texts of some 2 kB.
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(1), F.lit(250)),
        lambda k: F.translate(F.substring(F.md5(F.concat_ws("-", "id", k)), 1, 7),
                              "0123456789", "ghijklmnop"))).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    train_toxicity_model(docs.limit(20), labels)
    before = _held(spark)
    train_toxicity_model(docs, labels)
    least = min(before.values())
    grown = [mb - before.get(pid, least) for pid, mb in _held(spark).items()]
    assert max(grown) < 60
