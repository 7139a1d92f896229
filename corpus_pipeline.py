"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.llm.bpe import decode_ids, encode_texts, rank_file, shared_ranks
from tablesift.llm.decontamination import drop_leaks
from tablesift.llm.near_duplicates import drop_near_duplicates
from tablesift.llm.queries import RANKS, TOXIC_FROM
from tablesift.llm.repeated_spans import without_repeats
from tablesift.llm.storage import bound_text_batches, stored
from tablesift.llm.toxicity import score_toxicity, train_toxicity_model
from tablesift.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    bound_text_batches(spark)
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs, model, score_column="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC_FROM).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    bound_text_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that repeat anywhere in the corpus."""
    bound_text_batches(spark)
    return (without_repeats(docs.withColumnRenamed("text", "__text"), "__text", as_text=True)
            .withColumn("text", F.when(F.col("__text").isNotNull(), F.col("kept")))
            .withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def reject_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    bound_text_batches(spark)
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, and whether they decode to the text again."""
    bound_text_batches(spark)
    ranks = shared_ranks(spark, rank_file(RANKS))
    # Stored, so that a core runs one Python worker at a time and not two.
    decoded = decode_ids(stored(encode_texts(docs, ranks)), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("round_trip", same).drop("decoded")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", reject_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the stored rows of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
