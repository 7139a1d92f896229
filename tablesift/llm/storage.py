"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesift.session import checkpoint_dir, delete_folder, join_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back.

    What was shuffled for it is removed at once; Spark would else keep it until its
    driver collects garbage.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation,
    and gives every later use the same rows.  The files stay in the session's
    checkpoint folder, like Spark's own checkpoints.
    """
    return _written(df, join_path(checkpoint_dir(df.sparkSession), f"table-{uuid.uuid4().hex}"))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``stored`` whose tables are removed after the block.

    Nothing that is read later may come from them.
    """
    folder = join_path(checkpoint_dir(spark), f"tables-{uuid.uuid4().hex}")
    try:
        yield lambda df: _written(df, join_path(folder, uuid.uuid4().hex))
    finally:
        delete_folder(spark, folder)


def bound_text_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let the session send at most ``rows`` rows at a time to Python.

    Spark's usual 10,000 whole texts take much memory on both sides, which
    executors keep for later steps.  A smaller number set by the user stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def schema_with(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by more fields, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


def text_key(text: Column) -> Column:
    """A 16-byte identifier of a text; a null counts as an empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))
