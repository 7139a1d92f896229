"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once and leaves one bit and its measurements.  A policy
is a named set of rules, so a new policy, or the effect of leaving a rule out,
is a bitwise operation on the ledger and never a second reading of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.hashing import IS_SPACE, text_slices, windows, words
from tablesift.llm.storage import schema_with

# Rule name -> SQL condition of failure over the measurements; the position in
# this list is the rule's bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
    "stuttering": "100 * n_stutters > 20 * n_words",
}
BASE = ("few_words", "repeated_windows")
# Policy versions; a published version is never changed.
POLICIES = {
    "base": BASE,
    "web-1": (*BASE, "symbols", "word_length", "stuttering"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW = 5


def _repeated_words(code: np.ndarray) -> int:
    """Words within windows that occur twice or more, the first time included."""
    if len(code) < 2:
        return 0
    order = np.argsort(code, kind="stable")
    same = code[order[1:]] == code[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(code) + _WINDOW, np.int64)
    repeated = np.zeros(len(code), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated)
    edge[at] += 1
    edge[at + _WINDOW] -= 1
    return int((np.cumsum(edge) > 0).sum())


def _repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(column: pa.Array) -> np.ndarray:
    """One row of MEASURES for every text."""
    out = []
    for part in text_slices(column):
        found = words(part, lower=False)
        code, borders = windows(found, _WINDOW)
        data = part.data
        visible = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)

        def per_row(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

        again = np.zeros(len(found.code), bool)
        again[1:] = found.code[1:] == found.code[:-1]
        firsts = found.borders[:-1]
        again[firsts[firsts < len(again)]] = False
        rows = range(part.rows)
        out.append(np.stack([
            np.diff(found.borders), per_row(visible, part.borders),
            per_row(_SYMBOL[data], part.borders),
            [_repeated_lines(data[part.borders[r]:part.borders[r + 1]].tobytes()) for r in rows],
            [_repeated_words(code[borders[r]:borders[r + 1]]) for r in rows],
            per_row(again, found.borders)], axis=1).astype(np.int64))
    return np.concatenate(out) if out else np.zeros((0, len(MEASURES)), np.int64)


def quality_ledger(docs: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Measure every text once and record which rules it fails.

    Returns per row the id column, the MEASURES and ``failures``, with bit k set
    if rule k of RULES fails.  Words are runs of characters other than space and
    0x09 to 0x0D; a null text has none.  Counts: code points in words, symbols
    ``#*$%&|<>``, lines that repeat an earlier one, words in five-word windows
    that occur again, and words equal to the word before.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = schema_with(source.select("id"), ", ".join(f"{m} bigint" for m in MEASURES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(np.ascontiguousarray(c)) for c in table.T)],
                names=schema.names)

    bits = F.lit(0).cast("long")
    for k, rule in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return (source.mapInArrow(run, schema).withColumn("failures", bits)
            .withColumnRenamed("id", id_column))


def policy_mask(policy: str) -> int:
    return sum(1 << k for k, name in enumerate(RULES) if name in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: rows that fail it, and rows that fail nothing else
    of the policy, which leaving the rule out would keep."""
    mask = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    counts = []
    for k, name in enumerate(RULES):
        if name in POLICIES[policy]:
            counts += [F.struct(
                F.lit(name).alias("rule"),
                F.count_if(mask.bitwiseAND(F.lit(1 << k).cast("long")) != 0).alias("n_failed"),
                F.count_if(mask == (1 << k)).alias("n_failed_only"))]
    return ledger.agg(F.array(*counts).alias("r")).select(F.inline("r"))
