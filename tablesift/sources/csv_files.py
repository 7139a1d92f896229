"""CSV files on disk read as a typed table with Spark's CSV reader.

A folder of CSV files sharing one header becomes one DataFrame: every field
is read as text (quoted commas and doubled quotes understood, blank lines
skipped, padding kept), header names follow the upload rules (a blank name
at position k is 'Unnamed: k', a repeated name gets '.1', '.2', ...), the
missing tokens become null, and each column is cast to the type its values
support - integer (no missing), double, boolean (True/False, no missing) or
text - decided by one aggregate over the whole table.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.functions.lexical import BOOL_VALUES, FLOAT_PATTERN, INT_PATTERN
from tablesift.sources.uploads import unique_names, is_na

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the files under ``path``."""
    first = spark.read.text(path).first()
    line = "" if first is None else first[0]
    if line.startswith("﻿"):
        line = line[1:]
    fields = next(csv.reader(io.StringIO(line)), [])
    return unique_names(fields)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False
                  ) -> DataFrame:
    """All fields as text, missing tokens as null, pandas-style names.

    ``multi_line`` allows quoted line breaks; it makes each file one split,
    so it is off unless asked for.
    """
    names = header_names(spark, path)
    positional = [f"_c{i}" for i in range(len(names))]
    schema = ", ".join(f"{c} string" for c in positional)
    raw = (spark.read.schema(schema).options(**READ_OPTIONS)
           .option("multiLine", str(multi_line).lower()).csv(path))
    return raw.select(*[F.when(is_na(F.col(c)) | F.col(c).isNull(), F.lit(None))
                        .otherwise(F.col(c)).alias(n)
                        for c, n in zip(positional, names)])


def infer_types(text: DataFrame) -> DataFrame:
    """Cast each text column to the type all its values spell.

    One aggregate counts, per column, missing values and values that are not
    integers, not decimal numerals and not True/False; the casts are then
    gated by the same patterns, so text like '1d' or 'yes' stays text.
    """
    aggs = []
    for i, c in enumerate(text.columns):
        v = F.col(f"`{c}`")
        aggs += [F.count_if(v.isNull()).alias(f"m{i}"),
                 F.count_if(v.isNotNull() & ~v.rlike(INT_PATTERN)).alias(f"i{i}"),
                 F.count_if(v.isNotNull() & ~v.rlike(FLOAT_PATTERN)).alias(f"f{i}"),
                 F.count_if(v.isNotNull() & ~v.isin(*BOOL_VALUES)).alias(f"b{i}")]
    stats = text.agg(*aggs).first() if aggs else None
    cols = []
    for i, c in enumerate(text.columns):
        v = F.col(f"`{c}`")
        m, ni, nf, nb = (stats[f"m{i}"], stats[f"i{i}"], stats[f"f{i}"], stats[f"b{i}"])
        if m == 0 and ni == 0:
            cols.append(v.cast("bigint").alias(c))
        elif nf == 0:
            cols.append(v.cast("double").alias(c))
        elif m == 0 and nb == 0:
            cols.append((v == "True").alias(c))
        else:
            cols.append(v.alias(c))
    return text.select(*cols)


def read_csv_table(spark: SparkSession, path: str, multi_line: bool = False
                   ) -> DataFrame:
    """A folder (or file) of CSV files as one typed DataFrame."""
    return infer_types(read_csv_text(spark, path, multi_line))
