"""Main text of web pages by wrappers inferred from pages of the same host.

A page is a stream of block tags, each with the text that follows it.  The
streams of a host are aligned one after another: what only some pages have
becomes optional, what recurs in a row becomes a repeated group, and the texts
become slots.  The resulting regular expression has no alternatives.  Matching
it to a page tells which slot each text fills, and so whether it is article
text.  Tags are aligned only with tags on the same side of the article's border,
by the elements open in their own page, so a slot means the same in all pages.
"""

from __future__ import annotations

import html
from ast import literal_eval
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablesift.llm.storage import schema_with, stored

_TOKEN = regex.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", regex.S | regex.I)
_NAMES = regex.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.I)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split())
# End tags that HTML lets authors leave out.
OPEN_ENDED = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
VOID = frozenset("br hr meta link input img area base col embed source track wbr".split())
# Elements, and words in class, id or role names, that mark text outside the article.
OUTSIDE = frozenset(
    "head title nav footer aside form button select iframe dialog menu object".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer login masthead menu modal nav navbar "
    "navigation newsletter notice popup promo promotion related replies reply search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = ("article", "main")
# Elements whose class, id or role names describe the page, not a part beside the article.
_FRAMES = frozenset(("html", "body", *ARTICLE))
# Some sites put the whole page into one of these.
_MAY_HOLD_ARTICLE = frozenset(("form", "object"))
_LONGEST_GROUP = 8


@dataclass
class _Element:
    """An element of a page; ``marked`` if its tag or a name puts it outside the article."""

    name: str
    parent: _Element | None = None
    marked: bool = False
    marks: int = 0              # marked elements from here upwards
    beside: bool = False        # in an element that never holds the article
    inside: bool = False
    outside: bool = False


def _label(elements: list[_Element], blocks: list[_Element]) -> None:
    """Set ``inside`` and ``outside`` of elements in document order.

    The article is the ``article`` or else ``main`` element in the fewest marked
    ones, and what holds it is not outside.  ``blocks`` are the elements of the
    texts, longest first: in a page without such an element that has all its
    texts in marked ones, the longest text shows which of them hold the article.
    """
    roots = [e for e in elements if e.name in ARTICLE and not e.beside]
    known = roots or [e for e in blocks if not e.beside]
    least = min((e.marks for e in known), default=0)
    known = [e for e in known if e.marks == least]
    root = None
    if roots:
        root = next(a for a in ARTICLE if any(e.name == a for e in known))
        known = [e for e in known if e.name == root]
    for above in known[:None if roots else 1]:
        while above is not None and above.marks:
            above.marked, above.marks, above = False, 0, above.parent
    for e in elements:
        up = e.parent or e
        e.inside = root is None or e.name == root or up.inside
        e.outside = e.marked or up.outside or (root is None and e.name == "header")


def page_stream(page: str) -> tuple[list[str], list[str]]:
    """Block tags of a page and the text after each, character references decoded.

    A tag ends in ``=`` if the text after it belongs to the article.
    """
    top = _Element("")
    tags, texts, at = ["page"], [""], 0
    elements, stack, around = [top], [top], [top]
    for token in regex.finditer(_TOKEN, page):
        texts[-1] += page[at:token.start()]
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            texts[-1] += " "
            continue
        if token[2]:
            if any(e.name == name for e in stack):
                while stack.pop().name != name:
                    pass
            elif name in INLINE:
                continue
            # An inline element ended within one of its kind.
            if name in INLINE and stack[-1] is around[-1]:
                continue
        else:
            named = name not in _FRAMES and any(
                word in OUTSIDE_NAMES for found in regex.findall(_NAMES, token[4] or "")
                for word in regex.split(r"[^a-z]+", "".join(found).lower()))
            marked = named or name in OUTSIDE
            if name in INLINE and not marked:
                if stack[-1].name == name:
                    stack.append(stack[-1])
                continue
            if name == "body":              # the end tag of the head can be left out
                stack = [e for e in stack if e.name not in ("head", "title")]
            if name in OPEN_ENDED and stack[-1].name == name:
                stack.pop()
            if name not in VOID:
                up = stack[-1]
                stack.append(_Element(
                    name, up, marked, up.marks + marked,
                    up.beside or name == "header"
                    or (name in OUTSIDE and name not in _MAY_HOLD_ARTICLE)))
                elements.append(stack[-1])
        tags.append(token[2] + name)
        texts.append("")
        around.append(stack[-1])
    texts[-1] += page[at:]
    texts = [" ".join(html.unescape(t).split()) for t in texts]
    order = sorted((k for k, text in enumerate(texts) if text), key=lambda k: -len(texts[k]))
    _label(elements, [around[k] for k in order])
    kept = [k for k, tag in enumerate(tags)
            if texts[k] or not (tag[0] == "/" and tag[1:] in OPEN_ENDED)]
    return ([tags[k] + "=" * (around[k].inside and not around[k].outside) for k in kept],
            [texts[k] for k in kept])


def folded(tags: list) -> tuple:
    """Turn groups that recur in a row into one ``("+", ...)`` node, inner ones first."""
    nodes, changed = list(tags), True
    while changed:
        changed = False
        for size in range(1, _LONGEST_GROUP + 1):
            out: list = []
            k = 0
            while k < len(nodes):
                unit = nodes[k:k + size]
                end = k + size
                while len(unit) == size and nodes[end:end + size] == unit:
                    end += size
                if end > k + size:
                    group = unit[0] if size == 1 and isinstance(unit[0], tuple) else ("+", *unit)
                    out.append(group)
                    k, changed = end, True
                else:
                    out.append(nodes[k])
                    k += 1
            nodes = out
    return tuple(nodes)


def _group(node) -> tuple:
    return node if isinstance(node, tuple) else ("+", node)


def aligned(wrapper: list[tuple], shape: tuple) -> list[tuple]:
    """Widen a wrapper, a list of (node, optional), so that it covers a shape too."""
    match = SequenceMatcher(None, [_group(n) for n, _ in wrapper], [_group(n) for n in shape],
                            autojunk=False)
    out = []
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            out += [(n if isinstance(n, tuple) else m, optional)
                    for (n, optional), m in zip(wrapper[a:b], shape[c:d])]
        else:
            out += [(n, True) for n, _ in wrapper[a:b]] + [(n, True) for n in shape[c:d]]
    return out


def wrapper_pattern(shapes: list[tuple]) -> str:
    """The regular expression of a host; group ``text`` marks article slots."""
    wrapper = [(node, False) for node in shapes[0]]
    for shape in shapes[1:]:
        wrapper = aligned(wrapper, shape)

    def write(node) -> str:
        if isinstance(node, tuple):
            return f"(?:{''.join(write(n) for n in node[1:])})+"
        slot = f"{regex.escape(node)} "
        return f"(?P<text>{slot})" if node[-1] == "=" else f"(?:{slot})"

    return "".join(write(n) + "?" * optional if not isinstance(n, tuple) or not optional
                   else f"(?:{write(n)})?" for n, optional in wrapper)


@lru_cache(maxsize=512)
def _compiled(pattern: str) -> regex.Pattern:
    return regex.compile(pattern)


def article_text(page: str, pattern: str | None) -> str:
    """Article blocks of a page, joined by spaces; a page that does not fit its
    host's wrapper gets one of its own."""
    tags, texts = page_stream(page)
    line = "".join(f"{t} " for t in tags)
    found = None
    if pattern:
        try:
            found = _compiled(pattern).fullmatch(line, timeout=2)
        except TimeoutError:
            found = None
    if found is None:
        found = regex.fullmatch(wrapper_pattern([tuple(tags)]), line)
    starts = {at for at, _ in found.spans("text")} if "text" in found.re.groupindex else set()
    out, at = [], 0
    for tag, text in zip(tags, texts):
        if at in starts and text:
            out.append(text)
        at += len(tag) + 1
    return " ".join(out)


def _shapes(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [repr(folded(page_stream(p.as_py() or "")[0])) for p in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(shapes, pa.string())],
                                             names=["host", "shape"])
    return pages.select("host", "html").mapInArrow(run, "host string, shape string")


def host_wrappers(pages: DataFrame, shapes_per_host: int = 16) -> DataFrame:
    """(host, pattern): one wrapper per host of ``pages`` (host, html).

    Every page's folded stream is counted; the wrapper is made from a host's
    ``shapes_per_host`` most frequent ones, so a host of any size costs the same.
    """
    counts = _shapes(pages).groupBy("host", "shape").agg(F.count("*").alias("n"))
    order = W.partitionBy("host").orderBy(F.desc("n"), "shape")
    chosen = (counts.withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= shapes_per_host)
              .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("rank", "shape"))).alias("s"))
              .select("host", F.col("s")["shape"].alias("shapes")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns = [wrapper_pattern([literal_eval(s) for s in shapes])
                        for shapes in batch.column("shapes").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(patterns, pa.string())],
                                             names=["host", "pattern"])

    return chosen.mapInArrow(run, "host string, pattern string")


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html",
                      text_column: str = "text") -> DataFrame:
    """Add the article text of every page.

    White space within a block becomes one space, and blocks are joined by one
    space.  Menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and comments are left out.  A null or empty page has an empty text.  Pages
    whose address is null or names no host share one wrapper.  An existing
    column of the new name is replaced.
    """
    pages = pages.drop(text_column)
    host = F.lower(F.coalesce(F.try_parse_url(F.col(url_column), F.lit("HOST")), F.lit("")))
    wrappers = stored(host_wrappers(pages.select(host.alias("host"), F.col(html_column).alias("html"))))
    joined = (pages.withColumn("__host", host)
              .join(wrappers.select(F.col("host").alias("__host"), F.col("pattern").alias("__pattern")),
                    "__host", "left").drop("__host"))
    columns = pages.columns
    schema = schema_with(pages, f"`{text_column}` string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page.as_py() or "", pattern) for page, pattern in zip(
                batch.column(html_column), batch.column("__pattern").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(texts, pa.string())],
                names=schema.names)

    return joined.mapInArrow(run, schema)
