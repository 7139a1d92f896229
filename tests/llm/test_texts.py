"""Text operators against plain Python on small tables made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesift.llm.bpe import codec, decode_ids, encode_texts, rank_file, shared_ranks
from tablesift.llm.decontamination import drop_leaks, find_leaks
from tablesift.llm.language import identify_languages, train_language_model
from tablesift.llm.licenses import PASSAGES, scan_licences
from tablesift.llm.main_text import extract_main_text
from tablesift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tablesift.llm.quality import ablations, quality_ledger
from tablesift.llm.repeated_spans import without_repeats
from tablesift.llm.token_counts import count_section_tokens
from tablesift.llm.toxicity import score_toxicity, train_toxicity_model

DOCS = "doc_id bigint, text string"
RANKS = "byte_bpe_multi_50k.tiktoken"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "sta", "vel", "do", "rim")]


def sentence(seed: int, size: int) -> str:
    return " ".join(WORDS[(seed * 31 + k * k * 7 + k * seed) % len(WORDS)] + str(k % 9)
                    for k in range(size))


# Odd rows: null and empty texts, a null id, a repeated row, a repeated id, other alphabets.
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "twice"), (4, "twice"),
       (4, "same id, other text"), (5, "žluťoučký kůň 漢字 🙂\n\n\n  end  ")]


@pytest.fixture(scope="module")
def ranks(spark):
    return shared_ranks(spark, rank_file(RANKS))


def test_encoding_equals_one_call_also_over_chunk_borders(spark, ranks):
    long = [(10, sentence(3, 400) + "\n \n" + "it's  we'll\t\t" * 40), (11, "x" * 900),
            (12, " " * 700 + "end"), (13, "漢字🙂 " * 300)]
    docs = spark.createDataFrame(ODD + long, DOCS).withColumn("decoded", F.lit("clash"))
    rows = decode_ids(encode_texts(docs, ranks, chunk_chars=200, overlap=60), ranks).collect()
    own = codec(ranks.value)
    assert len(rows) == len(ODD + long)
    for r in rows:
        assert r["token_ids"] == own.encode(r["text"] or "").tolist()
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_section_counts_add_up(spark, ranks):
    docs = spark.createDataFrame(ODD, DOCS)
    own = codec(ranks.value)
    total = sum(len(own.encode(t or "")) for _, t in ODD)
    for rule in ("first", "last", "share"):
        parts = F.split("text", "(?<=[ n])")
        counts = count_section_tokens(docs, ranks, parts, rule=rule)
        assert counts.agg(F.sum("n_tokens")).head()[0] == pytest.approx(total)


def test_repeats_equal_brute_force(spark):
    shared = sentence(5, 12)
    rows = ODD + [(20, "start " + shared + " tail one"), (21, "other " + shared + " tail two"),
                  (22, "ab" * 40), (23, sentence(9, 30)), (24, shared[:30] + "?" + shared[31:])]
    width = 20
    seen = Counter(b[k:k + width] for b in ((t or "").encode() for _, t in rows)
                   for k in range(len(b) - width + 1))
    result = without_repeats(spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit(1)),
                             length=width).collect()
    assert len(result) == len(rows)
    for r in result:
        data = (r["text"] or "").encode()
        cut = {k + j for k in range(len(data) - width + 1) if seen[data[k:k + width]] > 1
               for j in range(width)}
        assert bytes(r["kept"]) == bytes(b for k, b in enumerate(data) if k not in cut)
        assert (r["n_bytes"], r["n_removed"]) == (len(data), len(cut))
        assert r["n_spans"] == sum(k - 1 not in cut for k in cut)


def groups_by_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label, sets


def test_near_duplicates_equal_brute_force(spark):
    base = sentence(1, 60).split()
    rows = [(k, t) for k, t in enumerate([None, "", "one two", "ONE two", sentence(2, 60)])]
    for k in range(40):     # edited copies, some of them linked only through others
        words = list(base)
        for j in range(k % 5):
            words[(k * 13 + j * 17) % 60] = f"edit{k}x{j}"
        rows.append((100 + k, " ".join(words)))
    expected, sets = groups_by_force(rows, 3, 85)
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle_words=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found.collect()} == {
        i: len(s) for i, s in sets.items()}


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    kept = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted(set(ODD), key=str)


def test_leaks(spark):
    item = sentence(7, 30)
    edited = " ".join("changed" if k % 9 == 5 else w for k, w in enumerate(item.split()))
    docs = spark.createDataFrame(ODD + [(30, "before " + item + " after"), (31, edited),
                                        (32, sentence(8, 50))], DOCS)
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(docs, items).collect()}
    assert set(found) == {(30, 1), (31, 1)} and found[30, 1] == 1.0
    assert drop_leaks(docs, items).count() == len(ODD) + 1


def test_edited_copy_beside_exact_ones_is_a_leak(spark):
    item = sentence(7, 30)
    edited = " ".join("changed" if k % 7 == 3 else w for k, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, item), (2, "again " + item), (3, edited)], DOCS)
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    found = {r["doc_id"]: r["score"] for r in find_leaks(docs, items).collect()}
    assert found == {1: 1.0, 2: 1.0, 3: pytest.approx(0.8)}


def test_quality_ledger(spark):
    junk = "spam ham eggs ham spam " * 9
    ledger = quality_ledger(spark.createDataFrame(ODD + [(40, junk), (41, sentence(4, 40))], DOCS))
    rows = {(r["doc_id"], r["n_words"]): r for r in ledger.collect()}
    assert rows[40, 45]["n_repeat_words"] == 45 and rows[40, 45]["failures"] & 2
    assert rows[41, 40]["failures"] == 0
    assert rows[5, 5]["word_chars"] == len(re.sub(r"\s", "", ODD[-1][1]))
    alone = {r["rule"]: (r["n_failed"], r["n_failed_only"]) for r in ablations(ledger, "base").collect()}
    assert alone == {"few_words": (8, 8), "repeated_windows": (1, 1)}


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav>{ad}"
            "<article><h1>Head {n}</h1><p>One <b>bo</b>ld &amp; so<br>on{more}"
            "<div class='comments'><p>Nice!</div></article><footer>F</footer></body></html>")
    pages = [(k, "http://host.example/a" if k else None, page.format(
        n=k, ad="<div class=ad>Buy</div>" * (k % 2), more="<p>More" * k)) for k in range(5)]
    pages += [(9, "http://host.example/b", None), (10, "not an address", "plain text")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert found == {k: f"Head {k} One bold & so on" + " More" * k for k in range(5)} | {
        9: "", 10: "plain text"}


def articles(spark, pages):
    df = spark.createDataFrame([(k, "http://host.example/", p) for k, p in enumerate(pages)],
                               "page_id int, url string, html string")
    return [r["text"] for r in extract_main_text(df).orderBy("page_id").collect()]


def test_main_text_where_pages_have_other_blocks_at_one_place(spark):
    page = "<body><article><h1>Head</h1>{}<p>One</p><h2>Two</h2></article><div>End</div></body>"
    blocks = ["<div class='ad'>Buy</div>", "<div>Plain</div>", "<p>A <a class=share>Share</a> b</p>"]
    assert articles(spark, [page.format(b) for b in blocks]) == [
        "Head One Two", "Head Plain One Two", "Head A b One Two"]


def test_main_text_in_elements_named_after_their_surroundings(spark):
    aside = "<div class='related'><article>Other</article></div><footer>End</footer>"
    assert articles(spark, [
        f"<body class='has-sidebar'><article><p>Text</article>{aside}</body>",
        f"<body><article class='post comments-open'><p>Text</article>{aside}</body>",
        f"<main class='no-sidebar'><p>Text<div class='comments'><article>No</article></div></main>{aside}",
        f"<div class='with-sidebar'><article><p>Text</article><div class='sidebar'>{aside}</div></div>",
        "<header>Site</header><div id='no-sidebar'><p>Text</div><footer>End</footer>",
    ]) == ["Text"] * 5


def test_licences_of_files_and_folders(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x = 1"),
             ("a/b/d.py", "# Licensed under the Apache License, Version 2.0.\nx = 1"),
             ("ab/e.py", "the license of the work"), (None, "Licensed under CC BY-NC 4.0."), ("f", None)]
    found = scan_licences(spark.createDataFrame(files, "path string, text string"))
    assert {r["path"]: (r["licence"], r["origin"]) for r in found.collect()} == {
        "a/LICENSE": ("MIT", "own"), "a/b/c.py": ("MIT", "inherited"),
        "a/b/d.py": ("Apache-2.0", "own"), "ab/e.py": (None, "none"), None: (None, "none"),
        "f": (None, "none")}


def test_standard_headers_and_licence_texts(spark):
    gpl = """# Tool is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    bsd = dict((name, text) for name, _, text in PASSAGES if name.startswith("BSD"))
    files = {
        "GPL-3.0": gpl.format(3), "GPL-2.0": "This is free software.\n" + gpl.format(2) + "\nx = 1",
        "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n"
                    "                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software "
                    "Foundation, Inc. <https://fsf.org/>\n Everyone is permitted to copy and distribute "
                    "verbatim copies\n of this license document, but changing it is not allowed.\n",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
                   " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
                   " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "ISC": "/* SPDX-License-Identifier: ISC */", "AGPL-3.0": "# SPDX-License-Identifier: AGPL-3.0-or-later",
        "MIT OR Apache-2.0": "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}",
        **{name: "Copyright 2020 A\n\n" + text.replace(", ", ",\n * ") for name, text in bsd.items()}}
    rows = [(f"{name}/LICENSE", text) for name, text in files.items()]
    rows += [(f"{name}/src/a.py", "x = 1") for name in files]
    found = scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {path: path.split("/")[0] for path, _ in rows}


def test_held_out_accuracy(spark):
    """Made-up texts: two languages, and insults that are spelt anew when held out."""
    tongues = {"en": "the thing that they think", "fr": "une fois que nous avons eu"}
    rows = [(k, f"{t} {sentence(k, 3)}", lang) for k in range(60) for lang, t in tongues.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = train_language_model(docs.where("doc_id < 40"))
    guess = identify_languages(docs.where("doc_id >= 40").select(
        "text", F.col("lang").alias("doc_id")), model)
    assert guess.where("lang_pred != doc_id").count() == 0
    assert [r["lang_pred"] for r in identify_languages(
        spark.createDataFrame([(1, None), (2, "12 !?")], DOCS), model).collect()] == ["und"] * 2

    rows = [(k, sentence(k, 30) + " you idiot moron" * (k % 3 == 0)) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k, _ in rows], "doc_id bigint, toxic int")
    toxic = train_toxicity_model(spark.createDataFrame(rows, DOCS), labels)
    test = spark.createDataFrame([(1, sentence(901, 30) + " idiotic morons"), (0, sentence(902, 30)),
                                  (0, None)], DOCS)
    insult, clean, empty = (r["toxicity"] for r in score_toxicity(test, toxic).collect())
    assert insult > 10 * clean and 0 < empty < 1


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rows = [(sentence(k, 5), "common") for k in range(600)]
    rows += [(f"{sentence(k, 4)} rare", f"rare{k % 8}") for k in range(16)] + [(None, "rare0")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for most in (40, 4):
        assert train_language_model(docs, max_rows=most).languages == [
            "common", *(f"rare{k}" for k in range(8))]


def test_empty_tables(spark, ranks):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id int, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert without_repeats(docs).count() == 0
    assert encode_texts(docs, ranks).count() == 0
    assert quality_ledger(docs).count() == 0
    assert find_leaks(docs, items).count() == 0
    assert count_section_tokens(docs, ranks, F.split("text", " ")).count() == 0
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0
    assert identify_languages(docs, train_language_model(docs.withColumn("lang", F.lit("x")))).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert score_toxicity(docs, train_toxicity_model(docs, labels)).count() == 0
