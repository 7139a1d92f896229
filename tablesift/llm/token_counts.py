"""Token counts of the fields or sections of a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.bpe import codec
from tablesift.llm.storage import schema_with

RULES = ("first", "last", "share")


def section_tokens(bounds: np.ndarray, token_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens between neighbouring ``bounds``, all in bytes from the text's start.

    A token over a boundary goes to the section of its first byte ("first"), of
    its last byte ("last"), or to each by the bytes it has there ("share").
    """
    if rule == "share":
        edges = np.concatenate([[0], token_ends])
        return np.diff(np.interp(bounds, edges, np.arange(len(edges))))
    if rule == "first":
        starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
        return np.diff(np.searchsorted(starts, bounds, side="left")).astype(float)
    return np.diff(np.searchsorted(token_ends, bounds, side="right")).astype(float)


def count_section_tokens(docs: DataFrame, ranks: Broadcast, sections: Column,
                         id_column: str = "doc_id", rule: str = "first") -> DataFrame:
    """Encode each document once and attribute its tokens to its sections.

    ``sections`` is an array of strings that make up the document in order;
    null entries count as empty, a null array as none.  Counting sections on
    their own would differ, as tokens reach over their borders; here the counts
    of a document add up to its length in tokens.

    Returns one row per section: the id column, ``section`` (from 0),
    ``n_bytes`` and ``n_tokens`` (double; whole numbers but for "share").
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    source = docs.select(F.col(id_column).alias("id"), F.transform(
        sections, lambda s: F.coalesce(s, F.lit(""))).alias("parts"))
    schema = schema_with(source.select("id"), "section int, n_bytes bigint, n_tokens double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for batch in batches:
            row, number, sizes, counts = [], [], [], []
            for k, parts in enumerate(batch.column("parts").to_pylist()):
                if not parts:
                    continue
                size = np.array([len(p.encode()) for p in parts], dtype=np.int64)
                ends = np.cumsum(own.sizes[own.encode("".join(parts))])
                bounds = np.concatenate([[0], np.cumsum(size)])
                row.append(np.full(len(parts), k))
                number.append(np.arange(len(parts), dtype=np.int32))
                sizes.append(size)
                counts.append(section_tokens(bounds, ends, rule))
            if row:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.concatenate(row))),
                     pa.array(np.concatenate(number)), pa.array(np.concatenate(sizes)),
                     pa.array(np.concatenate(counts))], names=schema.names)

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)
