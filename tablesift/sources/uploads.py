"""Uploaded files: which ones the audit accepts, and their cells.

CSV bodies are split into records by a small helper that runs Python's ``csv``
reader on each body (quoted commas, quoted line breaks and doubled quotes), a few
bodies at a time; Spark does everything else: header names, missing tokens,
padding short lines, column types and acceptance.  Workbook uploads arrive
already as cells (``sheet_cells``) and are pure Spark.

The long cell tables have one row per file, data row and column:

    csv:      file_id, row_id, ordinal, column_name, dtype, value
    workbook: file_id, row_id, ordinal, column_name, kind, value
"""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tablesift.functions.lexical import BOOL_VALUES, FLOAT_PATTERN, INT_PATTERN

# Field texts read as missing, besides the empty field.
NA_TOKENS = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

CSV_EXTENSIONS = (".csv",)
WORKBOOK_EXTENSIONS = (".xlsx",)
LEGACY_WORKBOOK_EXTENSIONS = (".xls",)

SPLIT_FIELDS = [
    StructField("names", ArrayType(StringType())),
    StructField("records", ArrayType(ArrayType(StringType()))),
    StructField("widest", IntegerType()),
]
# Bytes of CSV text that are held as split fields at a time, which take many times as much.
SPLIT_BYTES = 1 << 20


def unique_names(headers: list[str | None]) -> list[str]:
    """Column names of a header line, each used once.

    A blank header at position k is named 'Unnamed: k'.  From left to right, a
    name that is taken gets the first free ending of '.1', '.2', ...
    """
    taken: dict[str, None] = {}
    for place, header in enumerate(headers):
        base = header or f"Unnamed: {place}"
        endings = (f"{base}.{n}" for n in itertools.count(1))
        taken[base if base not in taken else next(e for e in endings if e not in taken)] = None
    return list(taken)


@pandas_udf(ArrayType(StringType()))
def name_columns(headers: pd.Series) -> pd.Series:
    return headers.map(lambda h: unique_names(list(h)))


def split_body(body: str | None) -> dict:
    """Header names and data records of one CSV body; blank lines skipped."""
    if body is None:
        return {"names": [], "records": [], "widest": 0}
    if body.startswith("﻿"):
        body = body[1:]
    csv.field_size_limit(max(len(body), csv.field_size_limit()))
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    if not rows:
        return {"names": [], "records": [], "widest": 0}
    header, records = rows[0], rows[1:]
    return {"names": unique_names(header), "records": records,
            "widest": max((len(r) for r in records), default=0)}


def _few_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SPLIT_BYTES`` of bodies, one row at least."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pc.binary_length(batch.column("body")).to_pylist()):
            size += length or 0
            if size >= SPLIT_BYTES:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def split_csv_bodies(files: DataFrame) -> DataFrame:
    """Replace the column ``body`` by the names, records and widest record of its CSV text."""
    kept = [c for c in files.columns if c != "body"]
    schema = StructType([*files.select(*kept).schema.fields, *SPLIT_FIELDS])
    types = {"names": pa.list_(pa.string()), "records": pa.list_(pa.list_(pa.string())),
             "widest": pa.int32()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_bodies(batches):
            parts = [split_body(b.as_py()) for b in batch.column("body")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept],
                 *[pa.array([p[name] for p in parts], kind) for name, kind in types.items()]],
                names=schema.names)

    return files.select(*kept, "body").mapInArrow(run, schema)


def _ends_with(name: Column, extensions) -> Column:
    low = F.lower(name)
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | low.endswith(ext)
    return cond


def file_format(name: Column) -> Column:
    """'csv', 'xlsx', 'xls' or null, from the case-insensitive extension."""
    return (F.when(_ends_with(name, CSV_EXTENSIONS), "csv")
            .when(_ends_with(name, WORKBOOK_EXTENSIONS), "xlsx")
            .when(_ends_with(name, LEGACY_WORKBOOK_EXTENSIONS), "xls"))


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Every upload with its format and, for CSV files, its split body:
    file_id, file_name, format, names, records, widest."""
    fmt = file_format(F.col("file_name"))
    is_csv = F.coalesce(fmt == "csv", F.lit(False))
    # The format of split files is a constant, so that whoever wants no CSV files splits none.
    split = split_csv_bodies(uploads.where(is_csv).select("file_id", "file_name", "body"))
    none = F.array()
    others = uploads.where(~is_csv).select(
        "file_id", "file_name", fmt.alias("format"),
        *[value.cast(field.dataType).alias(field.name)
          for field, value in zip(SPLIT_FIELDS, (none, none, F.lit(0)))])
    return split.select("file_id", "file_name", F.lit("csv").alias("format"),
                        "names", "records", "widest").union(others)


def workbook_cells(sheet_cells: DataFrame) -> DataFrame:
    """Cells of first sheets, whole copies collapsed."""
    return sheet_cells.where(F.col("sheet") == 0).dropDuplicates(
        ["file_id", "sheet", "row_index", "col_index"])


def with_reason(split: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and ``accepted`` to split uploads.

    The first reason that applies: unsupported_type, not_decoded (legacy
    .xls), empty (no data row), malformed (a CSV line with more fields than
    its header).  CSV checks read the split body in the same row; workbook
    checks need only a per-file count of data cells.
    """
    data_cells = workbook_cells(sheet_cells).where(F.col("row_index") > 0).groupBy(
        "file_id").agg(F.count(F.lit(1)).alias("__cells"))
    joined = split.join(data_cells, "file_id", "left")
    fmt = F.col("format")
    rows = F.coalesce(F.size("records"), F.lit(0))
    reason = (F.when(fmt.isNull(), "unsupported_type")
              .when(fmt == "xls", "not_decoded")
              .when((fmt == "csv") & (rows <= 0), "empty")
              .when((fmt == "xlsx") & F.col("__cells").isNull(), "empty")
              .when((fmt == "csv") & (F.col("widest") > F.size("names")), "malformed"))
    return joined.withColumn("reason", reason).drop("__cells").withColumn(
        "accepted", F.col("reason").isNull())


def acceptance(uploads: DataFrame, sheet_cells: DataFrame,
               screened: DataFrame | None = None) -> DataFrame:
    """Accept or reject every upload, with the first reason that applies.
    ``screened`` is what ``with_reason`` gave for these uploads, if it is at hand."""
    if screened is None:
        screened = with_reason(split_uploads(uploads), sheet_cells)
    return screened.select("file_id", "file_name", "accepted", "reason", "format")


def is_na(value: Column) -> Column:
    return (value == "") | value.isin(*NA_TOKENS)


def csv_cells(split: DataFrame) -> DataFrame:
    """Typed long cells of split CSV bodies (accepted ones)."""
    rows = split.select("file_id", "names",
                        F.posexplode("records").alias("row_id", "fields"))
    cells = rows.select(
        "file_id", "row_id",
        F.posexplode(F.transform(
            "names", lambda name, i: F.struct(
                name.alias("column_name"),
                F.get(F.col("fields"), i).alias("raw")))).alias("ordinal", "c"))
    raw = F.col("c.raw")
    cells = cells.select(
        "file_id", F.col("row_id").cast("bigint"), F.col("ordinal").cast("int"),
        F.col("c.column_name").alias("column_name"),
        F.when(raw.isNull() | is_na(raw), F.lit(None).cast("string")).otherwise(raw)
         .alias("value"))
    v = F.col("value")
    # The type is a property of a file's column; a window over (file,
    # column) keeps one pass over the parsed cells.  A file is one body row,
    # so this groups nothing larger than a single upload.
    column = Window.partitionBy("file_id", "ordinal")
    miss = F.count_if(v.isNull()).over(column)
    not_int = F.count_if(v.isNotNull() & ~v.rlike(INT_PATTERN)).over(column)
    not_float = F.count_if(v.isNotNull() & ~v.rlike(FLOAT_PATTERN)).over(column)
    not_bool = F.count_if(v.isNotNull() & ~v.isin(*BOOL_VALUES)).over(column)
    dtype = (F.when((miss == 0) & (not_int == 0), "int64")
             .when(not_float == 0, "float64")
             .when((miss == 0) & (not_bool == 0), "bool")
             .otherwise("object"))
    return cells.select("file_id", "row_id", "ordinal", "column_name",
                        dtype.alias("dtype"), "value")


def sheet_cells_table(cells: DataFrame) -> DataFrame:
    """Long table of the first sheet of workbook uploads.

    Row 0 holds the headers; data rows run to the last row holding a cell,
    columns to the largest column index holding a cell.  Absent cells give
    null kind and value.
    """
    first = workbook_cells(cells)
    extent = first.groupBy("file_id").agg(
        F.max("row_index").alias("__last_row"), F.max("col_index").alias("__last_col"))
    headers = first.where(F.col("row_index") == 0).select(
        "file_id", "col_index", F.col("text").alias("__header"))
    columns = extent.select("file_id", F.explode(
        F.sequence(F.lit(0), F.col("__last_col"))).alias("col_index"))
    columns = (columns.join(headers, ["file_id", "col_index"], "left").groupBy("file_id")
               .agg(F.array_sort(F.collect_list(F.struct("col_index", "__header"))).alias("__h"))
               .select("file_id", F.posexplode(name_columns(F.col("__h")["__header"]))
                       .alias("col_index", "column_name")))
    # The grid of data rows by columns is generated from each file's extent
    # (two sequences), then names and cells are looked up by position.
    grid = extent.where(F.col("__last_row") >= 1).select(
        "file_id",
        F.explode(F.sequence(F.lit(1), F.col("__last_row"))).alias("row_index"),
        "__last_col").select(
        "file_id", "row_index",
        F.explode(F.sequence(F.lit(0), F.col("__last_col"))).alias("col_index"))
    grid = grid.join(columns, ["file_id", "col_index"])
    data = first.where(F.col("row_index") > 0).select(
        "file_id", "row_index", "col_index", "kind", "text")
    full = grid.join(data, ["file_id", "row_index", "col_index"], "left")
    return full.select(
        "file_id", (F.col("row_index") - 1).cast("bigint").alias("row_id"),
        F.col("col_index").cast("int").alias("ordinal"), "column_name",
        "kind", F.col("text").alias("value"))


def csv_audit_cells(cells: DataFrame) -> DataFrame:
    """CSV cells in the shape the cell audit reads.

    int64 and float64 columns are numeric; object columns are text; CSV
    cells never mix stored kinds, since every cell is text.
    """
    numeric = F.col("dtype").isin("int64", "float64")
    return cells.select(
        "file_id", "row_id", "ordinal", "column_name", "dtype", "value",
        F.when(numeric, F.col("value").cast("double")).alias("num"),
        numeric.alias("numeric"),
        F.when(F.col("dtype") == "object", F.col("value")).alias("pad_text"),
        F.lit(None).cast("string").alias("kind"))


def workbook_audit_cells(cells: DataFrame) -> DataFrame:
    """Workbook cells in the shape the cell audit reads.

    A column is numeric when all its present cells are int or float; str
    cells are checked for padding; stored kinds may mix.
    """
    present, kind = F.col("value").isNotNull(), F.col("kind")
    kinds = cells.groupBy("file_id", "ordinal").agg(
        F.count_if(~present).alias("__miss"),
        F.count_if(present & (kind != "int")).alias("__not_int"),
        F.count_if(present & ~kind.isin("int", "float")).alias("__not_number"),
        F.count_if(present & (kind != "bool")).alias("__not_bool"),
        F.count_if(present & (kind != "datetime")).alias("__not_time"))
    dtype = (F.when((F.col("__miss") == 0) & (F.col("__not_int") == 0), "int64")
             .when(F.col("__not_number") == 0, "float64")
             .when((F.col("__miss") == 0) & (F.col("__not_bool") == 0), "bool")
             .when(F.col("__not_time") == 0, "datetime64")
             .otherwise("object"))
    numeric = F.col("__not_number") == 0
    return cells.join(kinds, ["file_id", "ordinal"]).select(
        "file_id", "row_id", "ordinal", "column_name", dtype.alias("dtype"), "value",
        F.when(numeric & present, F.col("value").try_cast("double")).alias("num"),
        numeric.alias("numeric"),
        F.when(kind == "str", F.col("value")).alias("pad_text"),
        F.col("kind"))
