"""Plain-Python readings of the audit rules, used as test oracles."""

from __future__ import annotations

import math

from tablesift.functions.text import WHITESPACE


def quantile(sorted_vals, p):
    pos = (len(sorted_vals) - 1) * p
    lo = math.floor(pos)
    hi = math.ceil(pos)
    a, b = sorted_vals[lo], sorted_vals[hi]
    frac = pos - lo
    if frac == 0 or a == b:
        return a
    return a + (b - a) * frac


def outlier_count(values):
    vals = sorted(values)
    if len(vals) <= 3:
        return 0
    q1, q3 = quantile(vals, 0.25), quantile(vals, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return sum(1 for v in vals if v < lo or v > hi)


def padded(text):
    return text is not None and text.strip(WHITESPACE) != text


def score(n, c, m, o, d, i):
    if n * c == 0:
        return 0.0
    s = 100 - m / (n * c) * 30 - o / (n * c) * 20 - d / n * 25 - i * 5
    return round(max(0.0, min(100.0, s)), 1)


def grade(s):
    if s >= 90:
        return "Excellent"
    if s >= 70:
        return "Good"
    if s >= 50:
        return "Fair"
    return "Poor"
