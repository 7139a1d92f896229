"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.characters import letters, ngrams
from tablesift.llm.hashing import text_slices
from tablesift.llm.storage import schema_with

SIZES = (1, 2, 3)
UNKNOWN = "und"
_DRAWS = 1_000_000_007


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets, one column per language."""

    languages: list[str]
    log_prob: np.ndarray        # float32, (buckets, languages)
    bits: int


def _rows_per_language(counts: list[int], max_rows: int) -> float:
    """The most rows that each language may have for ``max_rows`` in all."""
    left = max_rows
    for k, n in enumerate(sorted(counts)):
        share = left / (len(counts) - k)
        if n > share:
            return share
        left -= n
    return float("inf")


def train_language_model(rows: DataFrame, text_column: str = "text",
                         language_column: str = "lang", max_rows: int = 20_000,
                         bits: int = 16) -> LanguageModel:
    """Fit a model on about ``max_rows`` of the labelled rows, chosen per language
    by a hash of their text; all rows are used if there are no more than that.

    Rows without a language or a letter are left out.  Every language of the
    others is learned: rare ones keep all their rows and frequent ones share the
    rest, with one text each at least.  Languages weigh the same however
    many rows they have.  The counts are summed in Spark; what reaches the
    driver is bounded by languages times buckets.
    """
    known = (rows.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
             .select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
             .withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(_DRAWS))))
    found = known.groupBy("language").agg(F.count("*").alias("n"), F.min("draw").alias("least")).collect()
    most = _rows_per_language([r["n"] for r in found], max_rows)
    limits = rows.sparkSession.createDataFrame(
        [(r["language"], max(r["least"], int(_DRAWS * min(most / r["n"], 1)))) for r in found],
        "language string, last bigint")
    chosen = (known.join(F.broadcast(limits), "language").where("draw <= last")
              .select("text", "language"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("language").to_pylist())
            for part in text_slices(batch.column("text")):
                points, borders = letters(part)
                for size in SIZES:
                    at, bucket = ngrams(points, size, bits)
                    row = np.searchsorted(borders, at, side="right") - 1
                    own = names[part.first + row]
                    for name in np.unique(own):
                        total = totals.setdefault(str(name), np.zeros(1 << bits, np.int64))
                        total += np.bincount(bucket[own == name], minlength=1 << bits)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at)), pa.array(at), pa.array(total[at])],
                names=["language", "bucket", "n"])

    counts = (chosen.repartition(8).mapInArrow(run, "language string, bucket bigint, n bigint")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.full((1 << bits, len(languages)), 0.5)
    for k, name in enumerate(languages):
        own = counts[counts["language"] == name]
        table[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), bits)


def _scores(points: np.ndarray, borders: np.ndarray, model: LanguageModel) -> np.ndarray:
    total = np.zeros((len(borders) - 1, len(model.languages)))
    for size in SIZES:
        at, bucket = ngrams(points, size, model.bits)
        if len(at) == 0:
            continue
        edges = np.searchsorted(at, borders)
        filled = np.flatnonzero(np.diff(edges))
        total[filled] += np.add.reduceat(model.log_prob[bucket], edges[:-1][filled], axis=0,
                                         dtype=np.float64)
    return total


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns per row the id column, ``lang_pred`` and ``score``, the model's
    probability of that language.  A text that is null or has no letter is
    ``und`` with score 0; so is every text if the model knows no language.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = schema_with(source.select("id"), "lang_pred string, score double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, sure = [], []
            for part in text_slices(batch.column("text")):
                points, borders = letters(part)
                total = _scores(points, borders, own)
                known = np.any(total != 0, axis=1) if own.languages else np.zeros(part.rows, bool)
                if own.languages:
                    pick = np.where(known, total.argmax(axis=1), len(own.languages))
                    top = total.max(axis=1, keepdims=True)
                    chance = 1 / np.exp(total - top).sum(axis=1)
                else:
                    pick, chance = np.zeros(part.rows, int), np.zeros(part.rows)
                best.append(names[pick])
                sure.append(np.where(known, chance, 0.0))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.concatenate(best), pa.string()),
                     pa.array(np.concatenate(sure))], names=schema.names)

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)
