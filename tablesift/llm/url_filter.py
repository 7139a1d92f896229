"""Allow or block web addresses by rules and by what the rules say of similar ones.

Addresses of a host form a tree of path segments.  Segments that vary (numbers,
or too many different words at one place) become wildcards, and sibling branches
whose share of blocked addresses doesn't differ significantly are merged.  The
addresses that a rule decides are the labels; a branch's smoothed share of blocked
ones then decides the addresses that no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty if it is null or has no ://."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    A rule is (verdict, host and path), such as ("block", "example.org/ads/").  It
    fits the host and its subdomains where the path starts with the rule's.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found.cast("struct<rule:string, verdict:string>")


def _smoothed(bad: Column, seen: Column, above: Column, strength: float) -> Column:
    """Share of blocked addresses, drawn towards that of the branch above."""
    return (bad + above * strength) / (seen + strength)


def _branches(paths: DataFrame, fan_out: int, strength: float, z: float) -> DataFrame:
    """The branches below every node: host, template, segment, and the label and
    purity of the branch that the segment leads to."""
    node = ["host", "template"]
    found = paths.where("segment is not null").groupBy(*node, "segment").agg(
        F.sum("seen").alias("seen"), F.sum("bad").alias("bad"), F.max("purity").alias("above"))
    nodes = found.groupBy(*node).agg(
        F.count("*").alias("branches"), F.sum("seen").alias("all_seen"),
        F.sum("bad").alias("all_bad"), F.max("above").alias("above"))
    wild = nodes.where(F.col("branches") > fan_out).select(
        *node, F.lit(None).cast("string").alias("segment"), F.lit("*").alias("label"),
        _smoothed(F.col("all_bad"), F.col("all_seen"), F.col("above"), strength).alias("purity"))

    # From here on a node has at most fan_out branches.
    few = found.join(nodes.where(F.col("branches") <= fan_out).select(*node), node)
    share = (F.col("bad") + 1) / (F.col("seen") + 2)
    siblings = Window.partitionBy(*node, F.col("seen") > 0).orderBy("share", "segment")
    both = F.col("seen") + F.lag("seen").over(siblings)
    pooled = (F.col("bad") + F.lag("bad").over(siblings) + 1) / (both + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("seen") + 1 / F.lag("seen").over(siblings)))
    differs = (F.col("seen") == 0) | F.coalesce(
        F.col("share") - F.lag("share").over(siblings) > z * error, F.lit(True))
    merged = (few.withColumn("share", share).withColumn("differs", differs.cast("int"))
              .withColumn("group", F.sum("differs").over(siblings)))
    group = Window.partitionBy(*node, F.col("seen") > 0, "group")
    names = F.array_sort(F.collect_set("segment").over(group))
    label = F.when(F.size(names) > 1, F.concat(F.lit("("), F.array_join(names, "|"), F.lit(")"))
                   ).otherwise(F.col("segment"))
    return merged.select(
        *node, "segment", label.alias("label"),
        _smoothed(F.sum("bad").over(group), F.sum("seen").over(group), F.col("above"),
                  strength).alias("purity")).union(wild)


def path_templates(urls: DataFrame, fan_out: int = 20, levels: int = 8, strength: float = 10.0,
                   z: float = 2.0) -> DataFrame:
    """Template and purity of every address form in ``urls`` (host, form, blocked).

    ``form`` is a path with its numbers replaced (``path_form``), and ``blocked``
    is true, false or null for an address without a label.  A place with more
    than ``fan_out`` different segments becomes a wildcard; segments from the
    ``levels``-th on count as one.  Returns host, form, ``template`` and ``purity``:
    the share of blocked addresses below the template, where the branch above
    counts like ``strength`` labelled addresses.
    """
    steps = F.split(F.regexp_replace("form", "^/", ""), "/", levels)
    paths = urls.groupBy("host", "form").agg(
        F.count("blocked").alias("seen"), F.count_if("blocked").alias("bad"))
    paths = stored(paths.withColumn("steps", steps))
    total = paths.agg(F.sum("bad"), F.sum("seen"), F.max(F.size("steps"))).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    hosts = paths.groupBy("host").agg(_smoothed(
        F.sum("bad"), F.sum("seen"), F.lit(overall), strength).alias("purity"))
    paths = paths.join(hosts, "host").withColumn("template", F.lit(""))
    for level in range(total[2] or 0):
        paths = stored(paths.withColumn("segment", F.get("steps", F.lit(level))))
        branches = _branches(paths, fan_out, strength, z)
        named = branches.where("segment is not null").withColumnsRenamed(
            {"label": "own", "purity": "own_purity"})
        wild = branches.where("segment is null").select(
            "host", "template", F.col("label").alias("any"), F.col("purity").alias("any_purity"))
        label = F.when(F.col("segment").isNotNull(), F.coalesce("own", "any"))
        paths = (paths.join(named, ["host", "template", "segment"], "left")
                 .join(wild, ["host", "template"], "left")
                 .select("host", "form", "seen", "bad", "steps",
                         F.when(label.isNotNull(), F.coalesce("own_purity", "any_purity"))
                         .otherwise(F.col("purity")).alias("purity"),
                         F.concat_ws("/", "template", label).alias("template")))
    return paths.select("host", "form", "template", "purity")


def path_form(path: Column) -> Column:
    """The path with every number, and every long hexadecimal name, as a star."""
    return F.regexp_replace(path, r"\b(?=[0-9a-f]*[0-9])[0-9a-f]{8,}\b|[0-9]+", "*")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_column: str = "url",
               reject_from: float = 0.8, fan_out: int = 20, levels: int = 8,
               strength: float = 10.0) -> DataFrame:
    """Add host, path, rule, verdict (allow or block), template and purity to pages.

    ``rules`` are (verdict, host and path), see ``deciding_rule``; the longest that
    fits decides.  Without one an address is blocked if its template's share of
    blocked addresses is ``reject_from`` or more; see ``path_templates`` for this
    and the other parameters.

    A null url, or one without ://, has an empty host and path.  Repeated rows and
    other columns stay; columns with the new names are replaced.
    """
    new = ["host", "path", "rule", "verdict", "template", "purity"]
    kept = [F.col(f"`{c}`").alias(f"__own{i}") for i, c in enumerate(pages.columns)]
    host, path = host_and_path(F.col(url_column))
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = split.select("*", path_form(F.col("path")).alias("form"), deciding_rule(
        F.col("host"), F.col("path"), rules).alias("found"))
    templates = path_templates(
        judged.select("host", "form", (F.col("found.verdict") == "block").alias("blocked")),
        fan_out, levels, strength)
    verdict = F.coalesce("found.verdict", F.when(F.col("purity") >= reject_from, "block")
                         .otherwise("allow"))
    back = [F.col(f"__own{i}").alias(c) for i, c in enumerate(pages.columns) if c not in new]
    return judged.join(templates, ["host", "form"], "left").select(
        *back, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"),
        "template", "purity")
