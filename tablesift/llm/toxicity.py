"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelt word shares most of
its vectors with the word it stands for.  Vectors and softmax are trained
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.characters import letters, ngrams
from tablesift.llm.hashing import text_slices
from tablesift.llm.memory import returns_memory
from tablesift.llm.storage import schema_with

SIZES = (3, 4, 5)
BITS = 20
# Neutral n-grams added to every average, so that a few n-grams of a very short
# text don't decide alone.
PADDING = 200


def _bags(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice the n-gram buckets in row order and the rows' borders in them."""
    # Positions and order of the n-grams take some hundred bytes per character.
    for part in text_slices(column, 1 << 18):
        points, borders = letters(part)
        found = [ngrams(points, size, BITS) for size in SIZES]
        at = np.concatenate([a for a, _ in found])
        row = np.searchsorted(borders, at, side="right") - 1
        order = np.argsort(row, kind="stable")
        yield (np.concatenate([b for _, b in found])[order],
               np.searchsorted(row[order], np.arange(part.rows + 1)))


def fit(bags: list[np.ndarray], toxic: np.ndarray, width: int = 2, passes: int = 10,
        batch: int = 64, rate: float = 8.0, least_texts: int = 8) -> np.ndarray:
    """Train vectors and softmax; returns each bucket's share in the log-odds,
    with the bias last.

    Buckets of fewer than ``least_texts`` texts keep a zero vector: they say
    nothing, but count in the average.

    The softmax is linear in the average, so a bucket's vector and the weights
    fold into one number, which is all that scoring needs.
    """
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    weights = rng.normal(0, 0.5, (width, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = np.full(1 << BITS, 1e-8, np.float32)
    steps_w, steps_b = np.full_like(weights, 1e-8), np.full_like(bias, 1e-8)
    # A text is its distinct buckets with their shares.
    texts, holders = [], np.zeros(1 << BITS, np.int32)
    for bag in bags:
        bucket, count = np.unique(bag, return_counts=True)
        texts.append((bucket, (count / (len(bag) + PADDING)).astype(np.float32)))
        holders[bucket] += 1
    known = holders >= least_texts
    vectors[~known] = 0
    texts = [(b[known[b]], share[known[b]]) for b, share in texts]
    used = np.flatnonzero([len(b) for b, _ in texts])
    rng.shuffle(used)
    batches = []
    for k in range(0, len(used), batch):
        rows = used[k:k + batch]
        sizes = np.array([len(texts[r][0]) for r in rows])
        bucket = np.concatenate([texts[r][0] for r in rows])
        order = np.argsort(bucket, kind="stable").astype(np.int32)
        own, first = np.unique(bucket[order], return_index=True)
        batches.append((rows, sizes, bucket, np.concatenate([texts[r][1] for r in rows]),
                        order, own, first))
    for _ in range(passes):
        for k in rng.permutation(len(batches)):
            rows, sizes, bucket, share, order, own, first = batches[k]
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            mean = np.add.reduceat(vectors[bucket] * share[:, None], starts, axis=0)
            logit = mean @ weights + bias
            chance = np.exp(logit - logit.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(rows)), toxic[rows]] -= 1
            g_mean = np.repeat(chance @ weights.T, sizes, axis=0) * share[:, None]
            g_weights, g_bias = mean.T @ chance, chance.sum(axis=0)
            g = np.add.reduceat(g_mean[order], first, axis=0)
            seen[own] += (g * g).mean(axis=1)
            vectors[own] -= rate * g / np.sqrt(seen[own])[:, None]
            steps_w += g_weights**2
            steps_b += g_bias**2
            weights -= 0.1 * g_weights / np.sqrt(steps_w)
            bias -= 0.1 * g_bias / np.sqrt(steps_b)
    odds = vectors @ (weights[:, 1] - weights[:, 0])
    return np.append(odds, bias[1] - bias[0]).astype(np.float32)


def log_odds(model: np.ndarray, bucket: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Log-odds of toxicity of every text of a slice."""
    sizes = np.diff(edges)
    out = np.full(len(sizes), model[-1], dtype=np.float64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        total = np.add.reduceat(model[bucket], edges[:-1][filled], dtype=np.float64)
        out[filled] += total / (sizes[filled] + PADDING)
    return out


def calibrated(model: np.ndarray, bags: list[np.ndarray], toxic: np.ndarray,
               at: float = 0.3) -> np.ndarray:
    """Shift the bias so that the threshold ``at`` gives the best F1 on held-back
    texts; without toxic ones the model stays as it is."""
    if not toxic.any():
        return model
    edges = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    odds = log_odds(model, np.concatenate(bags), edges)
    order = np.argsort(-odds, kind="stable")
    hits = np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())))
    nearest = odds[order[min(best + 1, len(order) - 1)]]
    model = model.copy()
    model[-1] += np.log(at / (1 - at)) - (odds[order[best]] + nearest) / 2
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", label_column: str = "toxic",
                         max_rows: int = 4_000) -> np.ndarray:
    """Fit a model on about ``max_rows`` of the labelled documents, chosen by a
    hash of their id; all are used if there are no more than that.

    Rows without a label, id or text are left out; ids labelled more than once
    count once, toxic if any label says so.  The bounded sample is trained in one
    task; the model, one number per bucket, comes back to the driver.
    """
    marked = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("toxic")))
    share = max_rows / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * share)
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .where("text is not null").join(chosen, "id").select("id", "text", "toxic"))

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, toxic, order = [], [], []
        for batch in batches:
            toxic += batch.column("toxic").to_pylist()
            order += batch.column("id").to_pylist()
            for bucket, edges in _bags(batch.column("text")):
                bags += [bucket[a:b] for a, b in zip(edges[:-1], edges[1:])]
        if bags:
            # Rows arrive in any order; training must not depend on it.
            fixed = sorted(range(len(bags)), key=lambda k: order[k])
            label = np.array([int(toxic[k] > 0) for k in fixed])
            bags = [bags[k] for k in fixed]
            back = np.arange(len(bags)) % 5 == 4
            model = fit([b for b, out in zip(bags, back) if not out], label[~back])
            model = calibrated(model, [b for b, out in zip(bags, back) if out], label[back])
            yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])

    found = rows.repartition(1).mapInArrow(run, "model binary").collect()
    if not found:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.frombuffer(found[0]["model"], dtype=np.float32)


def score_toxicity(docs: DataFrame, model: np.ndarray, text_column: str = "text",
                   score_column: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic, judged on its whole length.

    Texts without letters, nulls included, get the model's base rate.  An
    existing column of the new name is replaced.
    """
    docs = docs.drop(score_column)
    schema = schema_with(docs, f"`{score_column}` double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            odds = [log_odds(own, *bag) for bag in _bags(batch.column(text_column))]
            if odds:
                chance = 1 / (1 + np.exp(-np.concatenate(odds)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(chance)], names=schema.names)

    return docs.mapInArrow(run, schema)


def held_out(id_column: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of ids that training must not see."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(parts))
                      == part, F.lit(False))
