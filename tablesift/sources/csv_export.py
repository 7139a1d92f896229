"""Write a cleaned table as CSV files that read back to the same values."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType, TimestampNTZType, TimestampType

from tablesift.operators.spec import is_cell_type
from tablesift.session import checkpoint_dir, join_path

# Writer options: header line, doubled quotes inside quoted fields, padding
# kept, missing as an empty field and the empty string as "".
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as its text: cells as their text, others cast."""
    cols = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if is_cell_type(f.dataType):
            col = col["text"]
        elif isinstance(f.dataType, StructType):
            col = F.to_json(col)
        elif isinstance(f.dataType, (BooleanType, TimestampType, TimestampNTZType)):
            col = col.cast("string")
        cols.append(col.cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of CSV files with a header line."""
    as_text(df).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def csv_field(text: Column) -> Column:
    """A text as a CSV field: missing as nothing, an empty text as \"\"."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    plain = (text != "") & ~text.rlike('[",\r\n]')
    return F.when(text.isNull(), "").when(plain, text).otherwise(quoted)


def write_cell_tables(cells: DataFrame, path: str, key: str = "file_id") -> str:
    """Write tables held as long cells as CSV, one folder and file per ``key``.

    ``cells`` has ``key``, row_id, ordinal, column_name and ``text``.  Every file
    starts with its own header; rows follow by row_id.  A file is written by one
    task, which streams its sorted rows.
    """
    header = cells.groupBy(key, "ordinal").agg(F.first("column_name").alias("text")).select(
        key, F.lit(-1).cast("bigint").alias("row_id"), "ordinal", "text")
    fields = cells.select(key, "row_id", "ordinal", "text").unionByName(header)
    lines = fields.groupBy(key, "row_id").agg(F.array_join(F.array_sort(F.collect_list(
        F.struct("ordinal", csv_field(F.col("text")).alias("field"))))["field"], ",").alias("line"))
    # A row of one missing field would be a blank line, which readers skip.
    lines = lines.withColumn("line", F.when(F.col("line") == "", '""').otherwise(F.col("line")))
    (lines.repartition(key).sortWithinPartitions(key, "row_id").select(key, "line")
     .write.mode("errorifexists").partitionBy(key).text(path))
    return path


# On reading, an unquoted empty field is reported as the null marker and a
# quoted empty field as ''.  A marker no text can hold keeps the two apart.
_NULL_SENTINEL = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder written by ``write_csv`` back with every field as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema)
            .options(header="true", quote='"', escape='"', multiLine="true",
                     ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false",
                     nullValue=_NULL_SENTINEL, emptyValue="")
            .csv(path))


def export_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for an export under the shared checkpoint folder."""
    return join_path(checkpoint_dir(spark), "exports", f"{name}-{uuid.uuid4().hex}")
