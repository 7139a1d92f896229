"""Benchmark items that leaked into a corpus, exact, edited or paraphrased.

The word n-grams of the items are the seeds that bring a document and an item
together; a Smith-Waterman alignment of the item with the passage around the
seeds then says how much of it is there.  All n-grams count: those that an
edited copy keeps can be the most frequent ones, as exact copies hold them too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.hashing import text_slices, windows, words
from tablesift.llm.memory import returns_memory
from tablesift.llm.storage import schema_with, stored, text_key

# The filter of seeds has a fixed size, however many items there are.
_FILTER_BITS = 24
_MASK = np.uint64((1 << _FILTER_BITS) - 1)


def alignment_score(passage: np.ndarray, item: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item.

    A match counts 1; a changed, missing or added word costs 1/2.
    """
    if len(passage) == 0 or len(item) == 0:
        return 0.0
    cost = 0.5
    slope = cost * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        step = row[:-1] + np.where(passage == word, 1.0, -cost)
        new = np.maximum(row - cost, 0.0)
        np.maximum(new[1:], step, out=new[1:])
        row = np.maximum.accumulate(new + slope) - slope     # gaps along the passage
        best = max(best, float(row.max()))
    return best / len(item)


def _item_seeds(items: DataFrame, size: int) -> DataFrame:
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = words(part)
                code, borders = windows(found, size)
                row = np.repeat(np.arange(part.rows), np.diff(borders))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_key").take(pa.array(row + part.first)),
                     pa.array((np.arange(len(code)) - borders[row]).astype(np.int32)),
                     pa.array(np.diff(found.borders)[row].astype(np.int32)),
                     pa.array(code.view(np.int64))],
                    names=["item_key", "place", "n_words", "code"])
    return items.mapInArrow(run, "item_key binary, place int, n_words int, code bigint")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each of two addresses of every seed; 2 MB at any size."""
    both = F.array(F.col("code").bitwiseAND(int(_MASK)),
                   F.shiftrightunsigned("code", 40).bitwiseAND(int(_MASK)))
    bits = np.zeros(1 << _FILTER_BITS, bool)
    for row in seeds.select(F.explode(both).alias("b")).distinct().toLocalIterator():
        bits[row["b"]] = True
    return np.packbits(bits, bitorder="little")


def _passes(bits: np.ndarray, code: np.ndarray) -> np.ndarray:
    def test(at: np.ndarray) -> np.ndarray:
        return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    maybe = np.flatnonzero(test(code & _MASK))
    return maybe[test((code[maybe] >> np.uint64(40)) & _MASK)]


def _documents_with_seeds(docs: DataFrame, bits: np.ndarray, size: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    schema = schema_with(docs, "places array<int>, codes array<bigint>")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in text_slices(batch.column("text")):
                code, borders = windows(words(part), size)
                hit = _passes(own, code)
                if len(hit) == 0:
                    continue
                edges = np.searchsorted(hit, borders)
                rows = np.flatnonzero(np.diff(edges))
                ends = pa.array(np.append(edges[:-1][rows], len(hit)).astype(np.int32))
                row = np.searchsorted(borders, hit, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows + part.first)).columns,
                     pa.ListArray.from_arrays(
                         ends, pa.array((hit - borders[row]).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(code[hit].view(np.int64)))],
                    names=schema.names)

    return docs.mapInArrow(run, schema)


def _aligned(pairs: DataFrame, least_score: float) -> DataFrame:
    def score(passage: np.ndarray, item: np.ndarray) -> float:
        # No alignment matches more words than the passage has of the item.
        if np.isin(item, passage).mean() < least_score:
            return 0.0
        return alignment_score(passage, item)

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [w for p in text_slices(batch.column("text")) for w in _word_lists(p)]
            items = [w for p in text_slices(batch.column("item_text")) for w in _word_lists(p)]
            scores = [score(p[max(a, 0):b], i) for p, i, a, b in zip(
                passages, items, batch.column("first").to_pylist(),
                batch.column("last").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("item_key"), pa.array(scores)],
                names=["text_key", "item_key", "score"])
    return pairs.select("text_key", "item_key", "text", "item_text", "first", "last").mapInArrow(
        run, "text_key binary, item_key binary, score double")


def _word_lists(part) -> list[np.ndarray]:
    found = words(part)
    return [found.code[a:b] for a, b in zip(found.borders[:-1], found.borders[1:])]


def _leaks(docs: DataFrame, items: DataFrame, seed_words: int,
           least_score: float) -> tuple[DataFrame, DataFrame]:
    """Documents (id, text, text_key) with seeds, and leaks by text and item."""
    distinct = items.select("item_key", F.col("item_text").alias("text")).dropDuplicates(["item_key"])
    grams = stored(_item_seeds(distinct, seed_words))
    found = stored(_documents_with_seeds(docs, _seed_filter(grams), seed_words))

    texts = found.select("text_key", "places", "codes").dropDuplicates(["text_key"])
    hits = (texts.select("text_key", F.explode(F.arrays_zip("places", "codes")).alias("h"))
            .select("text_key", F.col("h.places").alias("at"), F.col("h.codes").alias("code")))
    # Seeds on one diagonal belong to one passage; half an item of drift is let in.
    begin = F.col("at") - F.col("place")
    half = F.greatest(F.floor(F.col("n_words") / 2), F.lit(1))
    places = (hits.join(grams, "code")
              .groupBy("text_key", "item_key", F.floor(begin / F.col("n_words")).alias("band"))
              .agg(F.min(begin - half).cast("int").alias("first"),
                   F.max(begin + F.col("n_words") + half).cast("int").alias("last")))
    pairs = (places.join(found.select("text_key", "text").dropDuplicates(["text_key"]), "text_key")
             .join(distinct.withColumnRenamed("text", "item_text"), "item_key"))
    leaks = (_aligned(pairs, least_score).where(F.col("score") >= least_score)
             .groupBy("text_key", "item_key").agg(F.max("score").alias("score")))
    return found, leaks


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       text_key(F.col(text_column)).alias("text_key"))


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", item_id_column: str = "item_id",
               item_text_column: str = "text", seed_words: int = 4,
               least_score: float = 0.6) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item.

    Returns the id columns of both and ``score``, the aligned share of the item,
    where it is at least ``least_score``.  Words are compared with A-Z
    lower-cased.  A copy is found if it has ``seed_words`` words in a row of the
    item.  Items of fewer than ``seed_words`` words, and null or empty texts,
    match nothing.  Repeated rows repeat their results.
    """
    test = _keyed(items, item_id_column, item_text_column).toDF("item_id", "item_text", "item_key")
    found, leaks = _leaks(_keyed(docs, id_column, text_column), test, seed_words, least_score)
    return (found.select("id", "text_key").join(leaks, "text_key")
            .join(test.select("item_id", "item_key"), "item_key")
            .select(F.col("id").alias(id_column), F.col("item_id").alias(item_id_column), "score"))


def drop_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", item_id_column: str = "item_id",
               item_text_column: str = "text", seed_words: int = 4,
               least_score: float = 0.6) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no item as ``find_leaks`` finds them."""
    test = _keyed(items, item_id_column, item_text_column).toDF("item_id", "item_text", "item_key")
    _, leaks = _leaks(_keyed(docs, id_column, text_column), test, seed_words, least_score)
    leaked = leaks.select(F.col("text_key").alias("__key")).distinct()
    return (docs.withColumn("__key", text_key(F.col(text_column)))
            .join(leaked, "__key", "left_anti").select(*docs.columns))
