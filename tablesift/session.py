"""Session-level helpers: reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A session without the setting gets a fresh folder only when it runs in
    local mode; on a cluster a machine-local folder would not survive the
    loss of an executor, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tablesift-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a result is read more than once and must be identical each
    time (range-partitioned sorts, statistics joined back to the data).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Like ``materialize``, but Spark then knows the table's size, so that it can
    tell whether to broadcast it.
    """
    spark = df.sparkSession
    path = join_path(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_stats(big: DataFrame, stats: DataFrame, keys: list[str],
               how: str = "inner", null_safe: bool = False,
               bounded: bool = False) -> DataFrame:
    """Join a per-group statistics table to the rows it describes.

    ``bounded`` statistics, which have one row per column or partition however
    many rows there are, are broadcast, so the rows are not shuffled.  For
    others no broadcast is forced.  With adaptive execution (on by default) Spark
    measures the statistics side once its shuffle stage has run and
    broadcasts it only if it is below ``spark.sql.adaptive.
    autoBroadcastJoinThreshold``; beyond that the sort-merge join stays,
    and a key partition much larger than the others (a hot group) is split
    over several tasks by the skew-join rule.  The statistics of a grouped
    audit grow with the number of groups, which is why their size is checked at
    run time.
    With ``null_safe`` a null key matches a null key.
    """
    if bounded:
        stats = F.broadcast(stats)
    if not null_safe:
        return big.join(stats, on=keys, how=how)
    return null_safe_join(big, stats, keys, how)


def null_safe_join(big: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Keeps one copy of each key column (the left one).
    """
    renamed = right.select(
        *[F.col(c).alias(f"__k_{c}") if c in keys else F.col(c)
          for c in right.columns])
    cond = None
    for k in keys:
        part = big[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = part if cond is None else cond & part
    joined = big.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__k_{k}" for k in keys])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself, if it exists."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def join_path(base: str, *parts: str) -> str:
    """Join folder names onto a path or URI."""
    return "/".join([base.rstrip("/"), *parts])


def null_safe_filter(df: DataFrame, keys_df: DataFrame, keys: list[str],
                     keep: bool) -> DataFrame:
    """Rows of ``df`` whose keys are (``keep``) or are not in ``keys_df``;
    a null key matches a null key.  A semi or anti join: no columns added."""
    other = keys_df.select(*[F.col(k).alias(f"__m{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        part = F.col(k).eqNullSafe(F.col(f"__m{i}"))
        cond = part if cond is None else cond & part
    return df.join(other, on=cond, how="left_semi" if keep else "left_anti")
