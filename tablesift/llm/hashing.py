"""Vectorised hashing of words and byte strings in Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers, in slices of a
bounded number of bytes, so memory follows the slice size (or the longest
single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)

# Bytes that separate words: space and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Bytes that separate terms: ASCII other than letters and digits.
IS_MARK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _symbols(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 2**64, size=256, dtype=np.uint64, endpoint=False)


_CASED = _symbols(1)
_LOWERED = _CASED.copy()
_LOWERED[ord("A"):ord("Z") + 1] = _CASED[ord("a"):ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    def grow(base: int) -> np.ndarray:
        out = np.ones(1, dtype=np.uint64)
        for k in range(bits):
            out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 2**64))])
        return out
    base = 0xD6E8FEB86659FD93
    return grow(base), grow(pow(base, -1, 2**64))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit identifier of the ordered pair (a, b), elementwise."""
    h = a * _MIX1
    h += b
    h *= _ODD
    h ^= h >> _SHIFT
    h *= _MIX2
    h ^= h >> _SHIFT
    return h


@dataclass
class TextSlice:
    """Some consecutive rows of a batch: their bytes and row borders."""

    first: int              # number of the first row in the batch
    data: np.ndarray        # uint8, the texts one after another
    borders: np.ndarray     # int64, len(rows) + 1 offsets into data

    @property
    def rows(self) -> int:
        return len(self.borders) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of at most ``limit`` bytes or one row.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, dtype=kind)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(borders, borders[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield TextSlice(at, raw[borders[at]:borders[end]],
                        borders[at:end + 1] - borders[at])
        at = end


@dataclass
class Words:
    """The words of a slice: bytes outside white space, split at row borders."""

    start: np.ndarray       # int64 offsets into the slice
    end: np.ndarray
    code: np.ndarray        # uint64 hash of each word
    borders: np.ndarray     # int64, rows + 1 offsets into the word arrays


def word_spans(part: TextSlice, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, a run of bytes that ``apart`` doesn't mark."""
    data, n = part.data, len(part.data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~apart[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = part.borders[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(part: TextSlice, lower: bool = True, apart: np.ndarray = IS_SPACE) -> Words:
    """Words of every row, hashed; ``lower`` folds A-Z to a-z first."""
    data, n = part.data, len(part.data)
    start, end = word_spans(part, apart)
    if n == 0:
        return Words(start, end, start.astype(np.uint64), np.zeros(part.rows + 1, np.int64))
    power, inverse = _powers(max(int(n).bit_length(), 20))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWERED if lower else _CASED)[data] * power[:n], out=total[1:])
    code = (total[end] - total[start]) * inverse[start]
    code = mix(code, (end - start).astype(np.uint64))
    return Words(start, end, code, np.searchsorted(start, part.borders))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row.

    Returns (code, borders): the runs of row r are code[borders[r]:borders[r+1]],
    in order.  Rows with fewer words have none.
    """
    n = len(found.code)
    counts = np.maximum(np.diff(found.borders) - size + 1, 0)
    borders = np.concatenate([[0], np.cumsum(counts)])
    if borders[-1] == 0:
        return np.zeros(0, np.uint64), borders
    code = found.code[:n - size + 1]
    for k in range(1, size):
        code = mix(code, found.code[k:n - size + 1 + k])
    row_end = np.repeat(found.borders[1:], np.diff(found.borders))[:n - size + 1]
    return code[np.arange(n - size + 1) + size <= row_end], borders


def one_code(codes: np.ndarray) -> np.uint64:
    """Hash of a short whole word sequence (fewer words than a window)."""
    out = np.array([len(codes)], dtype=np.uint64)
    for k in range(len(codes)):
        out = mix(out, codes[k:k + 1])
    return out[0]
