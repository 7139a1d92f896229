"""White-space handling that matches Python's ``str.strip()``.

Spark's ``trim`` removes only the ASCII space and a regex ``\\s`` only six
characters, while a pandas cleaning pipeline strips every code point that
Python treats as white space.  ``btrim`` with an explicit set removes exactly
those.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.strip() removes by default:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
# U+200B (zero width space) and U+FEFF (byte order mark) are not white space.
WHITESPACE = "".join(
    chr(cp)
    for cp in (
        *range(0x0009, 0x000D + 1),
        *range(0x001C, 0x0020 + 1),
        0x0085,
        0x00A0,
        0x1680,
        *range(0x2000, 0x200A + 1),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def strip_ws(col: Column) -> Column:
    """Strip white space at both ends; null stays null, all-blank becomes ''."""
    return F.btrim(col, F.lit(WHITESPACE))


def is_padded(col: Column) -> Column:
    """True when stripping white space changes a non-null value."""
    return col.isNotNull() & (strip_ws(col) != col)
