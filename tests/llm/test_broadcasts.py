"""Tables that grow with the corpus are shuffled, not gathered in Spark's driver."""

from __future__ import annotations

import random
from contextlib import contextmanager

from tablesift.llm.near_duplicates import near_duplicate_groups


@contextmanager
def _small_broadcasts(spark):
    """Tables taken for less than 1 MB are broadcast; more than 5 MB fails."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "1m", "spark.sql.maxBroadcastTableSize": "5m"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_near_duplicates_broadcast_no_exploded_table(spark):
    # Made-up texts: each half occurs in two documents, so that most sketch values are shared.
    draw = random.Random(5)
    halves = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(40)) for _ in range(8_000)]
    docs = spark.createDataFrame(
        [(i, f"{halves[i]} {halves[i - 1]}") for i in range(len(halves))],
        "doc_id bigint, text string")
    with _small_broadcasts(spark):
        groups = near_duplicate_groups(docs, shingle_words=3, percent=85)
        assert groups.where("kept and component_id = doc_id").count() == len(halves)


def test_near_duplicates_broadcast_no_well_compressed_table(spark):
    # Made-up texts: 400 letters in 20 copies each that differ in the last word, so that
    # the files of their sketch values are much smaller than the table.
    draw = random.Random(6)
    letters = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(80)) for _ in range(400)]
    docs = spark.createDataFrame(
        [(20 * i + k, f"{text} {k}") for i, text in enumerate(letters) for k in range(20)],
        "doc_id bigint, text string")
    with _small_broadcasts(spark):
        groups = near_duplicate_groups(docs, shingle_words=3, percent=85)
        assert groups.where("kept and component_id % 20 = 0").count() == len(letters)
