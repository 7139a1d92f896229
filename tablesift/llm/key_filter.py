"""A first, rough selection of rows by key that needs no shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Bits are numbered with so many binary digits at most, which makes 8 MB of them.
MOST_DIGITS = 26


def possible_rows(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``wanted``, and a few others.

    A join shuffles all rows of a large table, wanted or not.  Taken before it, this
    leaves little more than the join needs: every wanted key sets one bit among 16
    to 32 for each key, and rows stay if their bit is set.  With many millions of keys
    the bits fill up, and more rows stay.
    """
    digits = min(max(wanted.count().bit_length() + 4, 6), MOST_DIGITS)
    place = F.xxhash64(key).bitwiseAND((1 << digits) - 1)
    words = (wanted.select(place.alias("place"))
             .groupBy(F.expr("shiftright(place, 6)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
             .toArrow())
    table = np.zeros(1 << (digits - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = df.sparkSession.sparkContext.broadcast(table)

    @pandas_udf("boolean")
    def is_set(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return df.where(is_set(place))
