"""Grouping near-duplicates shuffles few texts and leaves few files behind."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tablesift.llm.key_filter import possible_rows
from tablesift.llm.near_duplicates import near_duplicate_groups
from tablesift.llm.storage import passing_tables, stored
from tablesift.session import checkpoint_dir


def _files(spark) -> dict[Path, int]:
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    return {p: p.stat().st_size for p in folder.rglob("*.parquet") if p.is_file()}


def test_rough_selection_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).withColumn("key", F.md5(F.col("id").cast("string")))
    wanted = rows.where("id % 20 = 0").select("key")
    left = possible_rows(rows, "key", wanted)
    assert left.join(wanted, "key").count() == 1_000
    assert left.count() < 3_000
    assert possible_rows(rows, "key", wanted.where("false")).count() == 0


def test_passing_tables_are_removed(spark):
    before = set(_files(spark))
    with passing_tables(spark) as store:
        kept = stored(store(spark.range(10)).where("id > 3"))
        assert len(set(_files(spark)) - before) > 1
    assert kept.count() == 6
    assert all("/table-" in str(p) for p in set(_files(spark)) - before)


def test_grouping_leaves_less_than_its_shingle_sets(spark):
    # Made-up texts: every one has a copy with another last word.
    word = F.concat(F.lit("w"), F.expr("hash(id div 2, i)").cast("string"))
    docs = (spark.range(400).withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(400))))
            .groupBy("id").agg(F.concat_ws(" ", F.sort_array(F.collect_list(word)),
                                           F.first("id").cast("string")).alias("text"))
            .withColumnRenamed("id", "doc_id"))
    docs = stored(docs)
    before = _files(spark)
    groups = near_duplicate_groups(docs)
    assert groups.where("kept").count() == 200
    left = sum(n for p, n in _files(spark).items() if p not in before)
    assert left < 400 * 400 * 8 / 2
