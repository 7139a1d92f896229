"""Byte spans that repeat anywhere in a corpus, by bucket refinement.

A suffix of the corpus starts in the bucket of its q-gram and is moved to finer
buckets by what follows at later offsets.  Two things keep this small enough to
shuffle.  Only one suffix per stretch of windows is bucketed: of each window of
``length`` bytes the q-gram with the smallest identifier, which equal windows
choose alike.  And identifiers of long strings are made from the identifiers of
their halves, so no string is hashed twice.

Buckets of one suffix hold nothing repeated.  In the others, equal surroundings
are settled by their identifiers.  What is left is compared, byte by byte, with
one member of its bucket (the pivot); members that part from the pivot at the
same place with the same bytes form the buckets of the next pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.hashing import TextSlice, mix, text_slices
from tablesift.llm.memory import returns_memory
from tablesift.llm.storage import schema_with, stored, text_key

_PLACE = np.uint64((1 << 22) - 1)
# Identifiers of all strings of a slice take some hundred bytes per byte of text.
_SLICE_BYTES = 1 << 18


def _identifiers(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all strings of ``size`` and of ``2 * size`` bytes."""
    h, n = data.astype(np.uint64), 1
    while True:
        if n < 8:
            longer = h[:-n] | (h[n:] << np.uint64(8 * n))
        else:
            longer = mix(h[:-n], h[n:])
        if n == size:
            return h, longer
        h, n = longer, 2 * n


def _gram(length: int) -> int:
    return 1 << (max(length // 2, 1).bit_length() - 1)


def _stretches(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose the same q-gram.

    Returns arrays: row, first window start within the row, number of further
    windows, offset of the q-gram from the first start, identifier of the
    q-gram, identifier of all bytes that the run's windows cover.
    """
    q = _gram(length)
    n = len(part.data)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    gram, double = _identifiers(part.data, q)
    least = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)
    wanted, size = length - q + 1, 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    starts = n - length + 1
    rest = wanted - size
    chosen = (np.minimum(least[:starts], least[rest:rest + starts]) & _PLACE).astype(np.int64)
    row_end = np.repeat(part.borders[1:], np.diff(part.borders))[:starts]
    at = np.flatnonzero(np.arange(starts) + length <= row_end)
    if len(at) == 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    pick = chosen[at]
    breaks = np.flatnonzero((np.diff(pick) != 0) | (np.diff(at) != 1)) + 1
    first = at[np.concatenate([[0], breaks])]
    last = at[np.concatenate([breaks - 1, [len(at) - 1]])]
    place = chosen[first]
    covered = last - first + length
    blocks = -(-(2 * length - q) // (2 * q))
    around = covered.astype(np.uint64)
    for k in range(blocks):
        offset = (covered - 2 * q) * k // max(blocks - 1, 1)
        around = mix(around, double[first + offset])
    row = np.searchsorted(part.borders, first, side="right") - 1
    return (row, first - part.borders[row], last - first, place - first,
            gram[place].view(np.int64), around.view(np.int64))


def _pieces(part: TextSlice, length: int) -> Iterator[tuple[TextSlice, int]]:
    """Cut a slice that holds one very long row; windows are kept whole."""
    if len(part.data) <= 2 * _SLICE_BYTES:
        yield part, 0
        return
    for at in range(0, len(part.data) - length + 1, _SLICE_BYTES):
        data = part.data[at:at + _SLICE_BYTES + length - 1]
        yield TextSlice(part.first, data, np.array([0, len(data)])), at


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for whole in text_slices(batch.column("text"), _SLICE_BYTES):
                for part, shift in _pieces(whole, length):
                    row, first, more, place, gram, around = _stretches(part, length)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("text_key").take(pa.array(row + part.first)),
                         pa.array(first + shift), pa.array(more.astype(np.int32)),
                         pa.array(place.astype(np.int32)), pa.array(gram), pa.array(around)],
                        names=["text_key", "start", "more", "place", "bucket", "around"])
    return texts.mapInArrow(run, "text_key binary, start bigint, more int, place int, "
                                 "bucket bigint, around bigint")


def shared_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
    return ((differ & -differ).bit_length() - 1) // 8 if differ else n


def shared_suffix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = (int.from_bytes(a[len(a) - n:], "big") ^ int.from_bytes(b[len(b) - n:], "big"))
    return ((differ & -differ).bit_length() - 1) // 8 if differ else n


# A member of a bucket: the bytes around its q-gram, where they start in the
# text, the q-gram's offset in them, and the window starts still open.  In the
# output, a row without a bucket is a repeated span: start to start + high.
_MEMBER = "text_key binary, start bigint, place int, low int, high int, bucket bigint, bytes binary"


def _surroundings(texts: DataFrame, length: int) -> DataFrame:
    """Members of the first buckets, read from ``texts`` (text_key, text, members)."""
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts_, members = batch.column("text"), batch.column("members")
            for key, text, mine in zip(batch.column("text_key"), texts_, members):
                data = text.as_buffer()
                for m in mine.as_py():
                    a, more = m["start"], m["more"]
                    rows.append((key.as_py(), a, m["place"], 0, more, m["bucket"],
                                 data[a:a + more + length].to_pybytes()))
            yield _batch(rows)
    return texts.mapInArrow(run, _MEMBER)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in _MEMBER.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _next_bucket(bucket: int, side: bytes, data: bytes) -> int:
    digest = hashlib.blake2b(data, digest_size=8, key=side + bucket.to_bytes(8, "big", signed=True))
    return int.from_bytes(digest.digest(), "big", signed=True)


def _refined(pairs: DataFrame, length: int) -> DataFrame:
    """Compare members with their pivot: repeated spans and members still open."""
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                data, place, low, high = r["bytes"], r["place"], r["low"], r["high"]
                other, there = r["pivot_bytes"], r["pivot_place"]
                right = place + shared_prefix(data[place:], other[there:])
                left = place - shared_suffix(data[:place], other[:there])
                a, b = max(left, low), min(right - length, high)
                if a <= b:
                    size = b - a + length
                    rows.append((r["text_key"], r["start"] + a, None, None, size, None, None))
                    rows.append((r["pivot_key"], r["pivot_start"] + a - place + there,
                                 None, None, size, None, None))
                a = max(low, right - length + 1)
                if a <= high:       # windows that hold the first other byte on the right
                    key = _next_bucket(r["bucket"], b"r", data[place:right + 1])
                    rows.append((r["text_key"], r["start"], place, a, high, key, data))
                b = min(high, left - 1, right - length)
                if low <= b:        # windows that hold only the one on the left
                    key = _next_bucket(r["bucket"], b"l", data[left - 1:place])
                    rows.append((r["text_key"], r["start"], place, low, b, key, data))
            yield _batch(rows)
    return pairs.mapInArrow(run, _MEMBER)


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """Spans of ``texts`` (text_key, text) covered by repeated strings.

    A string of ``length`` bytes counts if it also starts anywhere else, in the
    same row or another.  Returns (text_key, start, size) in bytes, distinct,
    possibly overlapping.
    """
    suffixes = _suffixes(texts, length)
    # Stored first, so that the join has an exchange of its own and a bucket with
    # many suffixes can be split over tasks.
    repeated = stored(suffixes.groupBy("bucket").agg(F.count("*").alias("n"))
                      .where("n > 1").select("bucket"))
    found = stored(suffixes.join(repeated, "bucket"))
    member = F.struct("text_key", "start", "more", "place", "bucket")
    classes = stored(found.groupBy("bucket", "around")
                     .agg(F.count("*").alias("n"), F.min(member).alias("member")))
    equal = classes.where("n > 1").select("bucket", "around")
    spans = (found.join(equal, ["bucket", "around"])
             .select("text_key", "start", (F.col("more") + length).alias("size")))
    mixed = (classes.groupBy("bucket").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 and least = 1").select("bucket"))
    lists = (classes.join(mixed, "bucket").groupBy("member.text_key")
             .agg(F.collect_list("member").alias("members")))
    members = stored(_surroundings(
        texts.join(lists, "text_key").select("text_key", "text", "members"), length))
    pivot = F.struct(F.xxhash64("text_key", "start").alias("order"), "text_key", "start",
                     "place", "bytes")
    while not members.isEmpty():
        pivots = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(pivot).alias("p"))
                  .where("n > 1")
                  .select("bucket", F.col("p.text_key").alias("pivot_key"),
                          F.col("p.start").alias("pivot_start"),
                          F.col("p.place").alias("pivot_place"),
                          F.col("p.bytes").alias("pivot_bytes")))
        step = stored(_refined(
            members.join(pivots, "bucket")
            .where((F.col("text_key") != F.col("pivot_key"))
                   | (F.col("start") != F.col("pivot_start"))), length))
        spans = spans.union(step.where("bucket is null")
                            .select("text_key", "start", F.col("high").alias("size")))
        members = step.where("bucket is not null")
    return spans.distinct()


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["start"] + s["size"]) for s in spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_repeats(docs: DataFrame, text_column: str = "text", length: int = 200,
                    as_text: bool = False) -> DataFrame:
    """Cut every byte that lies in a repeated string of ``length`` bytes.

    Texts are judged as UTF-8 bytes and on the input, so all copies of a passage
    go, the first one included; a null text counts as empty.  Returns the rows
    of ``docs`` with the columns ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept`` (the remaining bytes) added; columns of these
    names in ``docs`` are replaced.  ``kept`` is binary, as a cut may split a
    character; with ``as_text`` it is a string without such split characters.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*added)
    keyed = docs.withColumn("__key", text_key(F.col(text_column)))
    texts = (keyed.where(F.octet_length(text_column) >= length)
             .select(F.col("__key").alias("text_key"), F.col(text_column).alias("text")))
    cuts = (repeated_spans(texts, length).groupBy("text_key")
            .agg(F.collect_list(F.struct("start", "size")).alias("__spans")))
    joined = keyed.join(cuts.withColumnRenamed("text_key", "__key"), "__key", "left").drop("__key")
    columns = docs.columns
    schema = schema_with(docs, "n_bytes bigint, n_removed bigint, n_spans bigint, "
                         + ("kept string" if as_text else "kept binary"))

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column(text_column), batch.column("__spans")):
                data = text.as_py().encode() if text.is_valid else b""
                cut = _merged(spans.as_py() or [])
                edges = [0, *(x for span in cut for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                if as_text:
                    kept[-1] = kept[-1].decode(errors="ignore")
                runs.append(len(cut))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(kept, pa.string() if as_text else pa.binary())], names=schema.names)

    return joined.mapInArrow(run, schema)
