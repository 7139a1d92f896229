"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.storage import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of ``links`` with the smallest node it is connected to.

    Returns (node, component).  Links with a null end or from a node to itself
    are ignored; no links give no rows.  Each pass ties every node's larger
    neighbours to its smallest one, then its smaller neighbours likewise, which
    keeps components whole and shrinks their depth; passes end when each
    component is one star.  Only counts reach Spark's driver.
    """
    edges = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
        .distinct())
    while not _is_stars(edges):
        both = edges.union(edges.select(F.col("to"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("root"))
        up = (both.where(F.col("to") > F.col("node")).join(least, "node")
              .select(F.col("to").alias("node"), F.col("root").alias("to")).distinct())
        up = stored(up)
        least = up.groupBy("node").agg(F.min("to").alias("root"))
        down = up.join(least, "node")
        edges = stored(
            down.select("node", F.col("root").alias("to"))
            .union(down.where(F.col("to") != F.col("root"))
                   .select(F.col("to").alias("node"), F.col("root").alias("to")))
            .distinct())
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)


def _is_stars(edges: DataFrame) -> bool:
    """Whether each node has one link downwards and no link target has any."""
    ends = (edges.select("node", F.lit(1).alias("down"), F.lit(0).alias("up"))
            .union(edges.select(F.col("to"), F.lit(0), F.lit(1)))
            .groupBy("node").agg(F.sum("down").alias("down"), F.sum("up").alias("up")))
    return ends.where((F.col("down") > 1) | ((F.col("down") > 0) & (F.col("up") > 0))).isEmpty()
