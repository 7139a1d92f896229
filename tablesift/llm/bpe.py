"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
Two neighbouring chunks are stitched at a place where both put a pre-token
boundary: from there on they agree.  The pieces between such places are then
encoded on their own, and a text's ids are those of its pieces in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablesift.llm.memory import returns_memory
from tablesift.llm.storage import schema_with, text_key

# Longer runs of white space overflow the stack of the library's pattern matcher.
LONG_GAP = regex.compile(r"\s{100000,}")

# The pre-token pattern that the rank files were made with.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def rank_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A rank file's bytes (about a megabyte) for every task."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.tokens: list[bytes] = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.  A very long gap is one pre-token, but for its last
        character if more text follows, and is encoded without the matcher."""
        ids, done = [], 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            ids += [self._matched(text[done:gap.start()]),
                    np.array(self.encoding._encode_single_piece(text[gap.start():end]), np.int32)]
            done = end
        return np.concatenate([*ids, self._matched(text[done:])])

    def _matched(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    """The codec of a rank file, made once per Python worker."""
    return Codec(ranks)


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _with_ids(rows: DataFrame, text_column: str, ids_column: str, ranks: Broadcast,
              block: int = 1 << 22) -> DataFrame:
    schema = schema_with(rows, f"`{ids_column}` array<int>")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for batch in batches:
            texts, done, held = batch.column(text_column), 0, 0
            ids: list[np.ndarray] = []
            for k, text in enumerate(texts):
                ids.append(own.encode(text.as_py() or ""))
                held += len(ids[-1])
                if held >= block or k == len(texts) - 1:
                    part = batch.slice(done, k + 1 - done)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, id_lists(ids)], names=schema.names)
                    ids, done, held = [], k + 1, 0

    return rows.mapInArrow(run, schema)


def _boundaries(text: str, final: bool) -> list[int]:
    """Pre-token starts that follow a character other than white space.

    Without the end of the text, the last two pre-tokens may look different in
    the whole text, so their starts are left out.
    """
    starts = [m.start() for m in regex.finditer(PATTERN, text)]
    if not final:
        starts = starts[:-2]
    return [s for s in starts if s > 0 and not text[s - 1].isspace()]


def _chunked(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                whole = text.as_py()
                for part, at in enumerate(range(0, len(whole), size)):
                    final = at + size + overlap >= len(whole)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key], pa.binary()), pa.array([part], pa.int32()),
                         pa.array([whole[at:at + size + overlap]]), pa.array([final])],
                        names=["key", "part", "chunk", "final"])
    return texts.mapInArrow(run, "key binary, part int, chunk string, final boolean")


def _pretokenised(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    schema = schema_with(chunks, "head array<int>, tail array<int>")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, tail = [], []
            for text, final in zip(batch.column("chunk"), batch.column("final").to_pylist()):
                starts = _boundaries(text.as_py(), final)
                head.append([s for s in starts if s < overlap])
                tail.append([s - size for s in starts if s >= size])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(head, pa.list_(pa.int32())),
                 pa.array(tail, pa.list_(pa.int32()))], names=schema.names)

    return chunks.mapInArrow(run, schema)


def _long_text_ids(texts: DataFrame, ranks: Broadcast, size: int, overlap: int) -> DataFrame:
    """(key, ids) for distinct long texts (key, text)."""
    chunks = _chunked(texts, size, overlap).repartition("key", "part")
    order = W.partitionBy("key").orderBy("part")
    met = F.array_min(F.array_intersect("head", "before"))
    stitched = (
        _pretokenised(chunks, size, overlap)
        .withColumn("before", F.lag("tail").over(order))
        .withColumn("begin", F.when(F.col("part") == 0, F.lit(0)).otherwise(met))
        .withColumn("end", F.coalesce(F.lead("begin").over(order) + size, F.length("chunk")))
        .withColumn("apart", F.max(F.col("begin").isNull()).over(W.partitionBy("key"))))
    pieces = (stitched.where(~F.col("apart"))
              .select("key", "part", F.substring(
                  "chunk", F.col("begin") + 1, F.col("end") - F.col("begin")).alias("text")))
    # Chunks that never agree (a run longer than the overlap) leave one piece.
    whole = (texts.join(stitched.where("apart").select("key").distinct(), "key")
             .select("key", F.lit(0).alias("part"), "text"))
    return (_with_ids(pieces.union(whole), "text", "ids", ranks)
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("p"))
            .select("key", F.flatten(F.col("p")["ids"]).alias("ids")))


def encode_texts(docs: DataFrame, ranks: Broadcast, text_column: str = "text",
                 ids_column: str = "token_ids", chunk_chars: int = 50_000,
                 overlap: int = 2_000) -> DataFrame:
    """Add the token ids of every whole text, as one encoder call would give.

    No special tokens are added or recognised.  A null or empty text gets an
    empty list.  An existing column of the new name is replaced; other columns
    and repeated rows stay as they are.
    """
    docs = docs.drop(ids_column)
    is_long = F.coalesce(F.length(text_column), F.lit(0)) > chunk_chars
    short = _with_ids(docs.where(~is_long), text_column, ids_column, ranks)
    long = docs.where(is_long).withColumn("__key", text_key(F.col(text_column)))
    texts = long.select(F.col("__key").alias("key"), F.col(text_column).alias("text"))
    ids = _long_text_ids(texts.dropDuplicates(["key"]), ranks, chunk_chars, overlap)
    joined = long.join(ids.select(F.col("key").alias("__key"), F.col("ids").alias(ids_column)),
                       "__key")
    return short.union(joined.select(*docs.columns, ids_column))


def decode_ids(rows: DataFrame, ranks: Broadcast, ids_column: str = "token_ids",
               bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that a list of token ids stands for.

    The bytes of the tokens are joined as they are, so any list of known ids
    decodes, also one that ends within a character.  Null gives empty bytes.
    """
    rows = rows.drop(bytes_column)
    schema = schema_with(rows, f"`{bytes_column}` binary")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for batch in batches:
            out = [own.decode(ids.values.to_pylist() if ids.is_valid else [])
                   for ids in batch.column(ids_column)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(out, pa.binary())], names=schema.names)

    return rows.mapInArrow(run, schema)
