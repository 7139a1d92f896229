"""Search, resampling and address filtering against plain Python, on rows made up
for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesift.llm.resampling import resample
from tablesift.llm.search import best_documents
from tablesift.llm.url_filter import judge_urls

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"
TERM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Texts of common and rare words; odd rows and many equal ones among them."""
    draw = random.Random(4)
    names = ["the", "of", "Über", "x1", "漢字", *[f"word{k}" for k in range(60)], "w" * 90]
    chances = [1 / (k + 1) for k in range(len(names))]
    made = [(k, " ".join(draw.choices(names, chances, k=draw.choice([3, 25, 120]))))
            for k in range(300)]
    same = [(1000 + k, "the of word3 word9, word9") for k in range(70)]
    return made + same + [(5000, None), (5001, ""), (5002, " !?\n"), (None, "word3 of nobody"),
                          (5003, "twice word50"), (5003, "twice word50")]


def brute_search(docs, items, k):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, total = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    holders = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in held:
            m = 75 + 25 * n * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                    * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if s > 0:
                scores.append((-s, i is None, i))
        ranked = sorted(scores, key=lambda e: (e[0], e[1], e[2] or 0))[:k]
        out += [(item, r, i, -s) for r, (s, _, i) in enumerate(ranked, 1)]
    return out


def test_search_equals_scoring_every_document(spark, rows):
    items = [(1, "word3 word9 of the WORD9"), (2, "über 漢字 word41 word50 x1"), (3, None),
             (4, "unheard"), (5, " ".join(t or "" for _, t in rows[:20])), (6, "w" * 90)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("clash")).repartition(3)
    asked = spark.createDataFrame(items + items[:1], ITEMS)
    found = best_documents(docs, asked, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == brute_search(rows, items, 7)


def test_search_without_documents_or_queries(spark, rows):
    none, docs = spark.createDataFrame([], DOCS), spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(1, "word3")], ITEMS)
    assert best_documents(none, items).isEmpty()
    assert best_documents(docs, items.where("false")).isEmpty()


def brute_sample(docs, target, longest, buckets, min_words, percent):
    def features(text):
        w = terms(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets
                for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    s = Counter(b for _, t in docs for b in features(t))
    t = Counter(b for _, x in target for b in features(x))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
            for b in range(buckets)]
    out = []
    for i, text in docs:
        f = features(text)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        name = f"2024:{'' if i is None else i}"
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(f), weight, weight + noise, None, len(terms(text)) >= min_words])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, r in enumerate(able[:len(able) * percent // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.mark.parametrize("longest, min_words, percent", [(1, 20, 10), (3, 3, 61), (2, 0, 100)])
def test_sample_equals_brute_force(spark, rows, longest, min_words, percent):
    target = [(1, "word9 Word9 über"), (2, None), (3, "word30 of the " + "w" * 90)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("rank", F.lit("clash")).repartition(3)
    drawn = resample(docs, spark.createDataFrame(target, ITEMS), longest=longest, buckets=97,
                     min_words=min_words, percent=percent)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, drawn.collect()), key=repr) == brute_sample(
        rows, target, longest, 97, min_words, percent)


def test_sample_of_nothing(spark, rows):
    none, docs = spark.createDataFrame([], DOCS), spark.createDataFrame(rows[:3], DOCS)
    assert resample(none, docs).isEmpty()
    assert resample(docs, none, percent=0).where("rank is not null").isEmpty()


RULES = [("allow", "org/"), ("block", "shop.org/ads/"), ("block", "shop.org/ads/en/1")]


def test_longest_rule_decides(spark):
    urls = {
        "https://Shop.ORG/ads/en/12?q=://x": ("shop.org", "/ads/en/12", "shop.org/ads/en/1", "block"),
        "http://www.shop.org/ads/fr#top": ("www.shop.org", "/ads/fr", "shop.org/ads/", "block"),
        "http://bookshop.org/ads/fr": ("bookshop.org", "/ads/fr", "org/", "allow"),
        "http://shop.org": ("shop.org", "", None, "allow"),
        "no scheme.org/ads/": ("", "", None, "allow"),
        "x://a?b/c": ("a", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, 1) for u in urls] * 2, "url string, host int")
    judged = judge_urls(pages, RULES)
    assert judged.columns == ["url", "host", "path", "rule", "verdict", "template", "purity"]
    found = judged.collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]]
    assert judge_urls(pages.where("false"), RULES).isEmpty()


def test_templates_learn_from_decided_addresses(spark):
    # Made-up hosts: below /out/ rules block 60 words, below /new/ and /old/ they allow.
    rules = [("block", "a.net/out/w"), ("allow", "a.net/new/"), ("allow", "a.net/old/")]
    urls = ([f"http://a.net/out/w{chr(97 + k % 26)}{'x' * k}/item-{k}" for k in range(60)]
            + [f"http://a.net/{p}/{k}.html" for p in ("new", "old") for k in range(30)]
            + ["http://a.net/out/other/item-7", "http://a.net/fresh/7", "http://b.net/out/z/1"])
    judged = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    by_url = {r["url"]: r for r in judged.collect()}
    assert by_url["http://a.net/out/other/item-7"]["template"] == "/out/*/item-*"
    assert by_url["http://a.net/out/other/item-7"]["verdict"] == "block"
    assert by_url["http://a.net/new/3.html"]["template"] == "/(new|old)/*.html"
    assert by_url["http://a.net/fresh/7"]["verdict"] == "allow"
    assert by_url["http://b.net/out/z/1"]["verdict"] == "allow"
