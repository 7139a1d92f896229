"""Find the best documents for each of a set of query texts.

Documents are indexed in blocks.  Every posting list of a block has a sparse
table that gives the highest impact between any two documents.  The sum of these
maxima over a query's terms bounds the score of all documents in an interval.  A
search keeps the intervals whose bound can still reach the best scores, splits
the most promising ones at their document of highest impact, scores that
document and bounds the two intervals that remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.llm.hashing import IS_MARK, text_slices, words
from tablesift.llm.storage import stored

BLOCK_POSTINGS = 1 << 20
QUERY_BYTES = 1 << 23
WAVE = 64
# Intervals times terms that one search may hold.
INTERVAL_CELLS = 1 << 25


@dataclass
class Queries:
    """Some query texts: their terms and, for each text, how often each occurs."""

    ids: pa.Array
    codes: np.ndarray                           # sorted hashes of all their terms
    terms: list[tuple[np.ndarray, np.ndarray]]  # (numbers into codes, occurrences)


def read_queries(ids: pa.Array, texts: pa.Array) -> Queries:
    found = []
    for part in text_slices(texts):
        w = words(part, apart=IS_MARK)
        found += [w.code[a:b] for a, b in zip(w.borders[:-1], w.borders[1:])]
    codes = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    terms = [np.unique(np.searchsorted(codes, f), return_counts=True) for f in found]
    return Queries(ids, codes, terms)


def _postings(docs: DataFrame, codes: np.ndarray) -> DataFrame:
    """(id, n_terms, terms, counts): the query terms of every document, by number."""
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL(
        "n_terms bigint, terms array<int>, counts array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = words(part, apart=IS_MARK)
                n_terms = np.diff(found.borders)
                at = np.minimum(np.searchsorted(codes, found.code), len(codes) - 1)
                known = codes[at] == found.code
                row = np.repeat(np.arange(part.rows), n_terms)[known]
                key, counts = np.unique(row * len(codes) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(key, np.arange(part.rows + 1) * len(codes)),
                                pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, part.rows), pa.array(n_terms),
                     pa.ListArray.from_arrays(ends, pa.array(key % len(codes), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                    names=schema.names)

    return docs.mapInArrow(run, schema)


def _holders(postings: DataFrame, n_codes: int) -> np.ndarray:
    """The number of documents that hold each query term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_codes, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=n_codes)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         names=["term", "n"])

    out = np.zeros(n_codes, np.int64)
    counted = postings.select("terms").mapInArrow(run, "term bigint, n bigint")
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


@dataclass
class Corpus:
    """What a score needs to know of all documents together."""

    documents: int          # with a term
    terms: int              # with repeats
    weights: np.ndarray     # of each query term


def term_weights(documents: int, holders: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                     for n in holders.tolist()], dtype=np.int64)


class Block:
    """Posting lists of some documents, with a range maximum of their impacts."""

    def __init__(self, corpus: Corpus, n_terms: np.ndarray, row: np.ndarray,
                 term: np.ndarray, count: np.ndarray):
        self.size = len(n_terms)
        length = 75 + 25 * n_terms * corpus.documents // max(corpus.terms, 1)
        impact = corpus.weights[term] * (
            1_000_000_000 * count // (1000 * count + 12 * length[row]))
        key = term.astype(np.int64) * self.size + row
        order = np.argsort(key, kind="stable")
        self.key, self.impact = key[order], impact[order]
        longest = int(np.bincount(term).max()) if len(term) else 1
        # highest[j, i] is the place of the highest impact among 2**j from i on.
        self.highest = np.zeros((longest.bit_length(), len(key)), np.int32)
        if len(key):
            self.highest[0] = np.arange(len(key))
        for j in range(1, len(self.highest)):
            half = 1 << (j - 1)
            one, two = self.highest[j - 1, :-half], self.highest[j - 1, half:]
            self.highest[j] = self.highest[j - 1]
            self.highest[j, :-half] = np.where(self.impact[one] >= self.impact[two], one, two)
        self.levels = np.zeros(longest + 1, np.int8)
        for j in range(1, len(self.highest)):
            self.levels[1 << j:] = j

    def bounds(self, low: np.ndarray, high: np.ndarray,
               times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals, given as a range of each term's postings: the most that
        a document within can score, and the document of highest impact."""
        size = high - low
        level = self.levels[size]
        last = len(self.key) - 1
        one = self.highest[level, np.minimum(low, last)]
        two = self.highest[level, np.clip(high - (1 << level.astype(np.int64)), 0, last)]
        best = np.where(self.impact[one] >= self.impact[two], one, two)
        value = np.where(size > 0, self.impact[best] * times, 0)
        lead = np.take_along_axis(best, value.argmax(axis=1)[:, None], axis=1)[:, 0]
        return value.sum(axis=1), self.key[lead] % self.size

    def search(self, terms: np.ndarray, times: np.ndarray, k: int,
               least: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the k best, lower documents first among equals.

        Documents that score less than ``least``, or nothing, are left out.
        """
        first = terms.astype(np.int64) * self.size
        low = np.searchsorted(self.key, first)[None, :]
        high = np.searchsorted(self.key, first + self.size)[None, :]
        held = (high > low)[0]
        first, times, low, high = first[held], times[held], low[:, held], high[:, held]
        documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(first):
            return documents, scores
        bound, split = self.bounds(low, high, times)
        while True:
            open_ = np.flatnonzero(bound >= max(least, 1))
            if not len(open_):
                break
            if len(open_) > WAVE:
                chosen = np.argpartition(-bound[open_], WAVE)
                wave, rest = open_[chosen[:WAVE]], open_[chosen[WAVE:]]
            else:
                wave, rest = open_, open_[:0]
            # The split document's place in every list, and its score.
            wanted = first + split[wave][:, None]
            at = np.searchsorted(self.key, wanted)
            hit = self.key[np.minimum(at, len(self.key) - 1)] == wanted
            score = np.where(hit, self.impact[np.minimum(at, len(self.key) - 1)] * times, 0)
            documents = np.concatenate([documents, split[wave]])
            scores = np.concatenate([scores, score.sum(axis=1)])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            left = np.concatenate([low[wave], at + hit])
            right = np.concatenate([at, high[wave]])
            new_bound, new_split = self.bounds(left, right, times)
            good = new_bound >= max(least, 1)
            low = np.concatenate([low[rest], left[good]])
            high = np.concatenate([high[rest], right[good]])
            bound = np.concatenate([bound[rest], new_bound[good]])
            split = np.concatenate([split[rest], new_split[good]])
        reach = scores >= max(least, 1)
        documents, scores = documents[reach], scores[reach]
        order = np.lexsort([documents, -scores])[:k]
        return documents[order], scores[order]


def _blocks(batch: pa.RecordBatch, most_rows: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded number of rows and postings."""
    lengths = pc.fill_null(pc.list_value_length(batch.column("terms")), 0).to_numpy()
    before, at = np.concatenate([[0], np.cumsum(lengths)]), 0
    while at < batch.num_rows:
        end = int(np.searchsorted(before, before[at] + BLOCK_POSTINGS, side="right")) - 1
        end = min(max(end, at + 1), at + most_rows, batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def _candidates(postings: DataFrame, queries: Queries, corpus: Corpus, k: int,
                schema: T.StructType) -> DataFrame:
    """The best documents of every block for every query, as far as they can be
    among the best of all."""
    most_terms = max((len(t) for t, _ in queries.terms), default=1)
    most_rows = min(max(INTERVAL_CELLS // max(most_terms, 1), 64), 1 << 14)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64) for _ in queries.terms]
        for batch in batches:
            for rows in _blocks(batch, most_rows):
                # Document numbers follow the order of ids, which decides ties.
                rows = rows.take(pc.sort_indices(rows.column("id")))
                lists = rows.column("terms")
                row = np.repeat(np.arange(rows.num_rows), pc.list_value_length(lists).to_numpy())
                block = Block(corpus, rows.column("n_terms").to_numpy(), row,
                              lists.flatten().to_numpy(),
                              rows.column("counts").flatten().to_numpy().astype(np.int64))
                query, document, score = [], [], []
                for q, (terms, times) in enumerate(queries.terms):
                    least = int(best[q][0]) if len(best[q]) == k else 1
                    d, s = block.search(terms, times, k, least)
                    best[q] = np.sort(np.concatenate([best[q], s]))[-k:]
                    query.append(np.full(len(d), q))
                    document.append(d)
                    score.append(s)
                yield pa.RecordBatch.from_arrays(
                    [queries.ids.take(pa.array(np.concatenate(query))),
                     rows.column("id").take(pa.array(np.concatenate(document))),
                     pa.array(np.concatenate(query)), pa.array(np.concatenate(score))],
                    names=schema.names)

    return postings.mapInArrow(run, schema)


def _search_block(docs: DataFrame, queries: Queries, k: int, schema: T.StructType) -> DataFrame:
    postings = stored(_postings(docs, queries.codes))
    documents, terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = term_weights(documents, _holders(postings, len(queries.codes)))
    return _candidates(postings, queries, Corpus(documents, terms or 0, weights), k, schema)


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "doc_id",
                   text_column: str = "text", query_id: str = "item_id",
                   query_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every query text.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A term's part in a score grows with its rarity and with its
    occurrences, less so in long documents.  Returns the query's id, ``rank``
    (from 1), the document's id and ``score``; equal scores go to the smaller id,
    nulls last.  Only scores above 0 count, so a query may have fewer rows or none.

    Null texts have no terms.  Repeated query rows count once, repeated documents
    each time; an id with several query texts ranks each text's documents on their
    own.  Other columns are ignored.  The queries go to every task, in blocks of
    some megabytes of text; each block reads the documents once.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text"))
    asked = asked.where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // QUERY_BYTES + 1
    schema = T.StructType([
        T.StructField("query_id", asked.schema["query_id"].dataType),
        T.StructField("id", docs.schema["id"].dataType),
        T.StructField("query", T.LongType()), T.StructField("score", T.LongType())])
    out = docs.sparkSession.createDataFrame([], schema).withColumn("block", F.lit(0))
    for block in range(n_blocks):
        part = asked.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).toArrow()
        found = read_queries(part.column("query_id").combine_chunks(), part.column("text"))
        if len(found.codes):
            out = out.union(_search_block(docs, found, k, schema).withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_column),
                    "score"))
