"""Draw the documents of a corpus that resemble a target set of texts.

Words and word runs are hashed into buckets.  A bucket's gain says how much
more common it is in the target than in the corpus, and a document's weight is
the mean gain of its features.  Random noise that depends only on the document's
id turns the best scores into a weighted draw without replacement.  The lowest
score drawn is found by bisection, with an exact count at each step.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.llm.hashing import IS_MARK, TextSlice, text_slices, word_spans
from tablesift.llm.storage import stored
from tablesift.operators.order import number_rows

LONG_WORD = 64
LAST_ID = 2**63 - 1


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte, in the form that the register is updated with."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _continued_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray,
                   end: np.ndarray) -> np.ndarray:
    """CRC-32 values carried on over data[start:end], one span for each value."""
    register, length = ~crc, end - start
    long = np.flatnonzero(length > LONG_WORD)
    active = np.flatnonzero((length > 0) & (length <= LONG_WORD))
    step = 0
    while len(active):
        old = register[active]
        register[active] = _CRC[(old ^ data[start[active] + step]) & 0xFF] ^ (old >> 8)
        step += 1
        active = active[length[active] > step]
    out = ~register
    for i in long:
        out[i] = zlib.crc32(data[start[i]:end[i]].tobytes(), int(crc[i]))
    return out


def run_buckets(part: TextSlice, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray,
                                                                      np.ndarray]:
    """(words per row, row of each run, bucket of each run) of a slice's texts.

    Runs are 1 to ``longest`` consecutive words of a text joined by a space; the
    bucket is the CRC-32 of the run's bytes modulo ``buckets``.
    """
    data = _LOWER[part.data]
    start, end = word_spans(part, IS_MARK)
    row = np.searchsorted(part.borders, start, side="right") - 1
    crc = _continued_crc(np.zeros(len(start), np.uint32), data, start, end)
    rows, found = [row], [crc % np.uint32(buckets)]
    space = np.array([0x20], np.uint8)
    for more in range(1, min(longest, len(start))):
        first = np.zeros(len(start) - more, np.int64)
        crc = _continued_crc(crc[:-1], space, first, first + 1)
        crc = _continued_crc(crc, data, start[more:], end[more:])
        whole = row[more:] == row[:-more]
        rows.append(row[more:][whole])
        found.append((crc % np.uint32(buckets))[whole])
    return (np.bincount(row, minlength=part.rows), np.concatenate(rows), np.concatenate(found))


def _bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features in each bucket over all rows of a one-column table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(run_buckets(part, longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, rounded down."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weighted(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(id, n_words, n_features, weight) of every row of ``docs`` (id, text)."""
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL(
        "n_words bigint, n_features bigint, weight bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                n_words, row, bucket = run_buckets(part, longest, len(gains))
                n = np.bincount(row, minlength=part.rows)
                total = np.bincount(row, weights=gains[bucket], minlength=part.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, part.rows), pa.array(n_words),
                     pa.array(n), pa.array(total.astype(np.int64) // np.maximum(n, 1))],
                    names=schema.names)

    return docs.mapInArrow(run, schema)


def _noise(row_id: Column, seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from the id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def nth_smallest(rows: DataFrame, column: str, n: int, ways: int = 16) -> int:
    """The n-th smallest (from 1) of a column of whole numbers without nulls.

    Every job counts the rows up to ``ways`` - 1 values exactly and leaves the
    range between two of them.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // ways for i in range(1, ways)})
        counts = rows.agg(*[F.count_if(F.col(column) <= c) for c in cuts]).first()
        low, high = (max([low, *[c + 1 for c, k in zip(cuts, counts) if k < n]]),
                     min([high, *[c for c, k in zip(cuts, counts) if k >= n]]))
    return low


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id",
             text_column: str = "text", target_column: str = "text", longest: int = 1,
             buckets: int = 10_000, min_words: int = 20, percent: int = 10,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` % of the documents, more likely those like the target.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Returns one row per input row: the id (a whole number),
    ``n_features`` (runs of up to ``longest`` words), ``weight``, ``score``
    (weight plus noise) and ``rank``: 1, 2, ... from the highest score among
    those drawn, null for the rest.  Equal scores go to the smaller id, nulls
    last.  Only documents of ``min_words`` words or more can be drawn.

    A null or blank text has no features and weight 0.  Repeated rows count each
    time.  An empty target or corpus is allowed.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(_bucket_counts(docs.select("text"), longest, buckets),
                         _bucket_counts(target.select(target_column), longest, buckets))
    scored = stored(
        _weighted(docs, gains, longest)
        .withColumn("score", F.col("weight") + _noise(F.col("id"), seed))
        .withColumn("behind", F.when(F.col("n_words") >= min_words, -F.col("score")))
        .withColumn("tie", F.coalesce(F.col("id").cast("bigint"), F.lit(LAST_ID))))
    able = scored.where("behind is not null")
    wanted = able.count() * percent // 100
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    if wanted == 0:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))

    last = nth_smallest(able, "behind", wanted)
    ties = able.where(F.col("behind") == last)
    last_id = nth_smallest(ties, "tie", wanted - able.where(F.col("behind") < last).count())
    drawn = F.coalesce((F.col("behind") < last)
                       | ((F.col("behind") == last) & (F.col("tie") <= last_id)), F.lit(False))
    placed = number_rows(scored.where(drawn), ["behind", "tie"], name="place")
    # Rows that repeat the last id drawn may exceed the wanted number.
    rank = F.when(F.col("place") < wanted, F.col("place") + 1)
    return (placed.select(*columns, rank.cast("bigint").alias("rank"))
            .union(scored.where(~drawn).select(*columns, F.lit(None).cast("bigint"))))
