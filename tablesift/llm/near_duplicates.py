"""Near-duplicate documents from bottom-k sketches of their word shingles.

Every document's shingles are hashed with one function; the k smallest values
are its sketch.  Inverted lists of the retained values propose pairs, the
sketch of a pair's union estimates its similarity, and full shingle sets
confirm it.  Documents connected by confirmed links form a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.llm.components import connected_components
from tablesift.llm.hashing import one_code, text_slices, windows, words
from tablesift.llm.key_filter import possible_rows
from tablesift.llm.memory import returns_memory
from tablesift.llm.storage import passing_tables, stored, text_key

# Chance of missing a pair at the threshold through one sketch comparison.
MISS = 1e-9

# Writes a table and reads it back.
Store = Callable[[DataFrame], DataFrame]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct 63-bit shingle hashes of every text in the column."""
    for part in text_slices(column):
        found = words(part)
        code, borders = windows(found, size)
        for r in range(part.rows):
            a, b = borders[r], borders[r + 1]
            if b > a:
                yield np.unique(code[a:b] >> np.uint64(1)).view(np.int64)
            elif found.borders[r + 1] > found.borders[r]:
                whole = one_code(found.code[found.borders[r]:found.borders[r + 1]])
                yield np.array([whole >> np.uint64(1)], dtype=np.uint64).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _row_key(id_column: str, text_column: str) -> Column:
    """Identifies a row by id and text, so equal rows share it."""
    return text_key(F.concat_ws("\n", F.coalesce(F.col(id_column).cast("string"), F.lit("-")),
                                F.col(text_column)))


def _sketches(docs: DataFrame, id_column: str, text_column: str, size: int,
              k: int) -> DataFrame:
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         _row_key(id_column, text_column).alias("row_key"))
    schema = T.StructType([
        T.StructField("id", source.schema["id"].dataType),
        T.StructField("row_key", T.BinaryType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("sketch", T.ArrayType(T.LongType())),
    ])

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, least = [], [], []
            for s in shingle_sets(batch.column("text"), size):
                counts.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                least.append(s[:k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_key"), pa.array(counts, pa.int64()),
                 pa.array(keys, pa.binary()), _lists(least)], names=schema.names)

    return source.mapInArrow(run, schema)


def _full_sets(texts: DataFrame, size: int) -> DataFrame:
    """(set_key, hashes) of every row of ``texts`` (set_key, text)."""
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), _lists(list(shingle_sets(batch.column("text"), size)))],
                names=["set_key", "hashes"])
    return texts.select("set_key", "text").mapInArrow(
        run, "set_key bigint, hashes array<bigint>")


def least_shared(n: int, percent: int) -> int:
    """Values that two sketches of n values share at the threshold similarity,
    but for a chance of MISS."""
    p, tail = percent / 100, 0.0
    for i in range(n + 1):
        tail += comb(n, i) * p**i * (1 - p)**(n - i)
        if tail > MISS:
            return max(i, 1)
    return n


def _shared_at_threshold(n: Column, k: int, percent: int) -> Column:
    table = F.array(*[F.lit(least_shared(i, percent)) for i in range(1, k + 1)])
    return F.element_at(table, n)


def _similar(a: Column, b: Column, percent: int) -> Column:
    both = F.size(F.array_intersect(a, b))
    return both * 100 >= (F.size(a) + F.size(b) - both) * percent


def _shuffled(df: DataFrame) -> DataFrame:
    """Marks a table to be shuffled in a join and never broadcast.

    Spark counts an array as one value, and a stored table by its compressed files.  It
    would take a table of exploded or whole sketches and sets for a small one and gather
    all of it in its driver.
    """
    return df.hint("merge")


def _pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold.

    Pairs are stored first: Spark then knows their size, and only sets that occur
    in a pair need to be shuffled.
    """
    pairs = store(pairs)
    one = (sets.select(F.col("set_key").alias("a"), F.col("hashes").alias("ha"))
           .join(pairs.select("a").distinct(), "a", "left_semi"))
    two = (sets.select(F.col("set_key").alias("b"), F.col("hashes").alias("hb"))
           .join(pairs.select("b").distinct(), "b", "left_semi"))
    return (pairs.join(one, "a").join(two, "b")
            .where(_similar(F.col("ha"), F.col("hb"), percent)).select("a", "b"))


def _labelled(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (nodes.join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
            .withColumn("component", F.coalesce("component", "set_key")))


def _sharing_pairs(docs: DataFrame, values: DataFrame, apart: str, unit: int,
                   ahead: int, store: Store) -> DataFrame:
    """Pairs that share enough values, by their rarest ones; none is missed.

    ``docs`` has one row per document: scope, set_key, component, ref, ``least`` (how
    many values it shares with any partner at least) and ``cost``; ``values`` has scope, set_key and value.  Two documents of a scope are
    a pair if they differ in ``apart`` and in component, and if ``unit`` times the
    number of shared values can reach the sum of their costs.  The rarest ``ahead``
    values beyond those that propose a pair are compared as well; what no longer
    follows makes this exact.
    """
    spot = ["scope", "value"]
    counts = values.groupBy(*spot).agg(F.count("*").alias("holders")).where("holders > 1")
    # A document's own values are its rarest; only shared ones can be met in others.
    left = (F.size("shared") - F.col("least") + 1).cast("int")
    rare = store(
        values.join(_shuffled(counts), spot).groupBy("scope", "set_key")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value")))["value"].alias("shared"))
        .join(docs, ["scope", "set_key"]).where(left > 0)
        .withColumn("rarest", F.slice("shared", F.lit(1), left + ahead))
        .select("scope", "set_key", "component", "ref", "cost", "rarest",
                (F.size("shared") - F.size("rarest")).alias("rest"),
                F.explode(F.slice("rarest", F.lit(1), left)).alias("value")))
    main = (rare.groupBy(*spot, apart).agg(F.count("*").alias("n"))
            .groupBy(*spot).agg(F.max(F.struct("n", apart))[apart].alias("main"),
                                F.count("*").alias("parts")).where("parts > 1"))
    rest = _shuffled(rare).join(main, spot).where(F.col(apart) != F.col("main")).select(
        *spot, *[F.col(c).alias(f"x_{c}")
                 for c in ("set_key", "component", "ref", "cost", "rarest", "rest")])
    # A pair is met once, at its first common value.
    common = F.array_intersect("x_rarest", "rarest")
    first = F.element_at(common, 1) == F.col("value")
    most = F.size(common) + F.greatest("rest", "x_rest")
    enough = most * unit >= F.col("cost") + F.col("x_cost")
    return (rest.join(_shuffled(rare), spot)
            .where((F.col("component") != F.col("x_component"))
                   & (F.col(apart) != F.col(f"x_{apart}")) & enough & first)
            .select(*_pairs(F.col("x_set_key"), F.col("set_key"))).distinct())


def _references(met: DataFrame) -> DataFrame:
    """For every document the most popular centre that is about half like it."""
    near = met.where(F.col("shared") * 2 >= F.col("total"))
    popular = near.groupBy("centre").agg(F.count("*").alias("n"))
    return (near.join(popular, "centre").groupBy("set_key")
            .agg(F.max(F.struct("n", "centre"))["centre"].alias("ref")))


def _open_pairs(listed: DataFrame, met: DataFrame, sets: DataFrame, components: DataFrame,
                percent: int, store: Store) -> DataFrame | None:
    """Pairs across components that comparing with the centres left open.

    Only lists of three or more documents in several components matter.  Each of
    their documents refers to a centre like it, or to itself.  Documents with
    different references are compared by the rarest shingles of their full sets.
    Those with the same one, such as letters from one form, share most shingles;
    they are compared by their differences from it.  With r the reference's set and
    x, y what two sets lack of it, the sets share |r| - |x| - |y| shingles and as
    many more as they have differences in common.
    """
    labelled = _labelled(listed, components)
    lists = (labelled.groupBy("value")
             .agg(F.count("*").alias("n"), F.min("component").alias("low"),
                  F.max("component").alias("high"))
             .where((F.col("n") > 2) & (F.col("low") != F.col("high"))).select("value"))
    nodes = store(labelled.join(lists, "value").select("set_key", "component").distinct()
                  .join(_references(met), "set_key", "left")
                  .withColumn("ref", F.coalesce("ref", "set_key")))
    if nodes.isEmpty():
        return None

    unit = 2 * (100 + percent)
    sets = possible_rows(sets, "set_key", nodes.select("set_key").union(nodes.select("ref")).distinct())
    held = nodes.join(sets.withColumn("n", F.size("hashes")), "set_key")
    whole = held.select(
        F.lit(0).alias("scope"), "set_key", "component", "ref",
        F.ceil(F.col("n") * percent / 100).alias("least"), (F.col("n") * 2 * percent).alias("cost"))
    shingles = held.select(F.lit(0).alias("scope"), "set_key", F.explode("hashes").alias("value"))

    others = F.col("ref") != F.col("set_key")
    models = nodes.where(others).select("ref").distinct().join(
        sets.select(F.col("set_key").alias("ref"), F.col("hashes").alias("model")), "ref")
    lacking = F.array_except("model", "hashes")
    changed = store(
        held.where(others).join(models, "ref").select(
            "set_key", "component", "ref",
            (F.col("n") * 2 * percent + F.size(lacking) * unit
             - F.size("model") * (unit // 2)).alias("cost"),
            # Shingles that a set lacks are told from those it adds by their sign.
            F.concat(F.transform(lacking, lambda v: -v - 1), F.array_except("hashes", "model"))
            .alias("changes"))
        .union(held.where(~others).select(
            "set_key", "component", "ref", F.col("n") * (2 * percent - unit // 2),
            F.array().cast("array<bigint>"))))
    cheapest = changed.groupBy("ref").agg(F.min(F.struct("cost", "set_key")).alias("low"))
    compared = changed.join(cheapest, "ref")
    # Pairs that need no common difference are all linked with the cheapest set.
    both = F.col("cost") + F.col("low.cost")
    certain = compared.where((both <= 0) & (F.col("set_key") != F.col("low.set_key"))).select(
        *_pairs(F.col("set_key"), F.col("low.set_key")))
    different = compared.select(
        F.col("ref").alias("scope"), "set_key", "component", "ref",
        F.greatest(F.ceil(both / unit), F.lit(1)).alias("least"), "cost")
    changes = changed.select(F.col("ref").alias("scope"), "set_key", F.explode("changes").alias("value"))
    return (_sharing_pairs(whole, shingles, "ref", unit, 0, store)
            .union(_sharing_pairs(different, changes, "component", unit, 64, store))
            .union(certain).distinct())


def _linked(docs: DataFrame, classes: DataFrame, id_column: str, text_column: str,
            shingle_words: int, percent: int, k: int, store: Store) -> DataFrame:
    """The component of every set (set_key, first, sketch) that is linked with another."""
    # Inverted lists: of each sketch only the rarest values, of which two
    # sketches at the threshold must share one.
    values = classes.select("set_key", F.size("sketch").alias("n"),
                            F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    first = F.col("n") - _shared_at_threshold(F.col("n"), k, percent) + 1
    listed = store(
        values.join(_shuffled(common), "value").groupBy("set_key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
        .withColumn("own", F.col("n") - F.size("shared"))
        .where(first > F.col("own"))
        .select("set_key", "own", F.explode(F.slice(
            F.col("shared")["value"], F.lit(1),
            (first - F.col("own")).cast("int"))).alias("value")))
    # Among equals, lists agree on one of a few centres, so that most pairs recur.
    turn = F.pmod("value", F.lit(8))
    centres = (listed.groupBy("value")
               .agg(F.min(F.struct("own", F.xxhash64(turn, "set_key").alias("h"),
                                   F.col("set_key").alias("key")))["key"].alias("centre")))
    sketches = classes.select("set_key", "sketch")
    union = F.slice(F.sort_array(F.array_union("sa", "sb")), 1, k)
    estimate = F.size(F.array_intersect(union, F.array_intersect("sa", "sb")))
    # How much of the union's sketch a document and its centres share.
    met = store(
        _shuffled(listed).join(centres, "value").where(F.col("set_key") != F.col("centre"))
        .select("set_key", "centre").distinct()
        .join(_shuffled(sketches.toDF("set_key", "sa")), "set_key")
        .join(_shuffled(sketches.toDF("centre", "sb")), "centre")
        .select("set_key", "centre", estimate.alias("shared"), F.size(union).alias("total")))
    proposed = (met.where(F.col("shared") >= _shared_at_threshold(F.col("total"), k, percent))
                .select(*_pairs(F.col("set_key"), F.col("centre"))).distinct())

    # Stored, so that Spark knows its size and shuffles whole texts only if it must.
    wanted = store(listed.select("set_key").distinct().join(classes, "set_key")
                   .select("first.row_key", "set_key"))
    source = docs.select(_row_key(id_column, text_column).alias("row_key"),
                         F.col(text_column).alias("text"))
    texts = (possible_rows(source, "row_key", wanted).join(wanted, "row_key")
             .dropDuplicates(["row_key"]))
    sets = store(_full_sets(texts, shingle_words))
    links = store(_confirmed(proposed, sets, percent, store))
    components = connected_components(links, "a", "b")
    more = _open_pairs(listed, met, sets, components, percent, store)
    if more is not None:
        found = _confirmed(more, sets, percent, store)
        components = connected_components(links.union(found), "a", "b")
    return components


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int,
             percent: int, sketch_size: int) -> tuple[DataFrame, DataFrame]:
    """All rows (id, row_key, n_shingles, digest) and, for every set's digest, its
    group's first row."""
    k = sketch_size
    rows = stored(_sketches(docs, id_column, text_column, shingle_words, k))
    # Short numbers stand for the distinct sets in all that follows.
    classes = stored(
        rows.where("n_shingles > 0").groupBy("digest")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("first"),
             F.min("sketch").alias("sketch"))
        .withColumn("set_key", F.monotonically_increasing_id()))

    with passing_tables(docs.sparkSession) as store:
        components = _linked(docs, classes, id_column, text_column, shingle_words, percent, k, store)
    groups = _labelled(classes.select("set_key", "digest", "first"), components)
    least = groups.groupBy("component").agg(F.min("first").alias("leader"))
    return rows, groups.join(least, "component").select("digest", "leader")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", shingle_words: int = 5,
                          percent: int = 80, sketch_size: int = 32) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` similar.

    Words are runs of characters other than space and 0x09 to 0x0D, with A-Z
    lower-cased.  A text with fewer than ``shingle_words`` words has one shingle,
    its whole word sequence; a null or blank text has none and is linked with
    nothing.  Similarity is intersection over union of the full sets.

    Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether the row has that id).  Rows with a null id get null
    for ``kept`` if their group has an id, and true if it has none.  Rows that
    repeat an id with the same text share one result.  Other columns of
    ``docs`` are ignored.

    Equal sets are merged before any comparison.  Each list of a retained value
    compares its documents with one centre, the one with the fewest values of
    its own; pairs that this leaves open are compared by their rarest shingles.
    """
    rows, leaders = _grouped(docs, id_column, text_column, shingle_words, percent, sketch_size)
    return (rows.join(leaders, "digest", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("leader.id"))
                    .otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.when(F.col("component_id").isNull(), F.lit(True))
                        .otherwise(F.col(id_column) == F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 5, percent: int = 80,
                         sketch_size: int = 32) -> DataFrame:
    """Keep one row of every group of ``near_duplicate_groups``, with all columns.

    The row with the smallest id stays (one without an id only if the group has
    none), once if it is repeated.  Texts without a word belong to no group and
    all stay.
    """
    _, leaders = _grouped(docs, id_column, text_column, shingle_words, percent, sketch_size)
    blank = ~F.coalesce(F.col(text_column), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    key = leaders.select(F.col("leader.row_key").alias("__row")).distinct()
    kept = (docs.where(~blank).withColumn("__row", _row_key(id_column, text_column))
            .join(key, "__row").dropDuplicates(["__row"]).select(*docs.columns))
    return kept.union(docs.where(blank))
