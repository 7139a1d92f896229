"""Hashed character n-grams of Arrow text columns."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tablesift.llm.hashing import TextSlice

GAP = 32
_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1,
                                   0xD3A2646D)]


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Every code point's lower-case letter, or a gap if it is no letter."""
    out = np.full(0x110000, GAP, dtype=np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            low = s.lower()
            out[c] = ord(low) if len(low) == 1 else c
    return out


def letters(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of a slice's texts, each text after one gap.

    Returns (points, borders): text r is points[borders[r]:borders[r + 1]].
    A last gap ends the last text.
    """
    data = part.data
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    borders = before[part.borders]
    folded = np.insert(_folded()[points], borders[:-1], GAP)
    return np.append(folded, np.uint32(GAP)), borders + np.arange(len(borders))


def ngrams(points: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, bucket) of the n-grams that lie within one word.

    A gap may stand first or last, which marks the word's border; the n-gram
    must hold a letter.
    """
    n = len(points) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    h = np.zeros(n, np.uint32)
    gap = points == GAP
    keep = ~gap[:n] if size == 1 else ~(gap[:n] & gap[1:n + 1]) if size == 2 else ~gap[1:n + 1]
    for k in range(size):
        h += points[k:n + k] * _FACTORS[k]
        h ^= h >> np.uint32(15)
        if 1 < k < size - 1:
            keep &= ~gap[k:n + k]
    h *= np.uint32(0x9E3779B1 + 2 * size)
    at = np.flatnonzero(keep)
    return at, h[at] >> np.uint32(32 - bits)
