"""Licences of files: their own notices, or those of the nearest directory.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.storage import stored

# Licence notices as their publishers word them, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("MPL-2.0", "This file is subject to the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version.")
_GNU_TITLE = (
    "GNU {}General Public License Version {} Copyright (C) {} Free Software Foundation, Inc. {} "
    "Everyone is permitted to copy and distribute verbatim copies of this license document, but "
    "changing it is not allowed.")
_FSF_ADDRESS = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain "
    "the above copyright notice, this list of conditions and the following disclaimer. 2. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
    '"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
# Standard headers and the openings of licence texts, which go over several lines:
# by identifier, the number of words at the start that must be there as they are, and the text.
PASSAGES = (
    ("MIT", 4, "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     'software and associated documentation files (the "Software"), to deal in the Software without '
     "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
     "Software is furnished to do so, subject to the following conditions: The above copyright "
     "notice and this permission notice shall be included in all copies or substantial portions of "
     "the Software."),
    ("Apache-2.0", 5, 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
     "this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", 2, "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS "
     "AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions."),
    ("GPL-3.0", 3, _GNU_HEADER.format("", 3)),
    ("GPL-2.0", 3, _GNU_HEADER.format("", 2)),
    ("GPL-1.0", 3, _GNU_HEADER.format("", 1)),
    ("LGPL-3.0", 3, _GNU_HEADER.format("Lesser ", 3)),
    ("LGPL-2.1", 3, _GNU_HEADER.format("Lesser ", 2.1)),
    ("LGPL-2.0", 3, _GNU_HEADER.format("Library ", 2)),
    ("GPL-3.0", 4, _GNU_TITLE.format("", "3, 29 June 2007", 2007, "http://fsf.org/")),
    ("GPL-2.0", 4, _GNU_TITLE.format("", "2, June 1991", "1989, 1991", _FSF_ADDRESS)),
    ("GPL-1.0", 4, _GNU_TITLE.format("", "1, February 1989", 1989, _FSF_ADDRESS)),
    ("LGPL-3.0", 5, _GNU_TITLE.format("Lesser ", "3, 29 June 2007", 2007, "http://fsf.org/")),
    ("LGPL-2.1", 5, _GNU_TITLE.format("Lesser ", "2.1, February 1999", "1991, 1999", _FSF_ADDRESS)),
    ("LGPL-2.0", 5, _GNU_TITLE.format("Library ", "2, June 1991", 1991, _FSF_ADDRESS)),
    ("BSD-2-Clause", 4, _BSD.format("")),
    ("BSD-3-Clause", 4, _BSD.format(
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission. ")),
    ("MPL-2.0", 5, "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
     "2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
     "http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", 3, 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each '
     "individual or legal entity that creates, contributes to the creation of, or owns Covered "
     "Software."),
    *((f"CC-{code}-4.0", 3, f"Creative Commons {name} 4.0 International Public License By exercising the "
       "Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
       f"of this Creative Commons {name} 4.0 International Public License")
      for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                         ("BY-NC", "Attribution-NonCommercial"))),
)
# Every passage has one of these words.
_PASSAGE_WORDS = "(?i)licen[cs]e|redistribution|hereby"
_ID = r"\(?[A-Za-z0-9.+]+(?:-[A-Za-z0-9.+]+)*\)?"
_SPDX = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_ID})*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
_SPLIT = r"[^a-z0-9.]+|\.(?![0-9])"


def _terms(text: str) -> list[str]:
    return [t for t in re.split(_SPLIT, text.lower()) if t]


def template_weights(templates: tuple[tuple[str, str], ...]) -> tuple[list[tuple], float]:
    """TF-IDF rows (licence, term, weight, idf), weights of length 1 for each
    template, and the idf of a term that no template has."""
    bags = [(name, Counter(_terms(text))) for name, text in templates]
    holders = Counter(term for _, bag in bags for term in bag)
    idf = {t: math.log((1 + len(bags)) / (1 + n)) + 1 for t, n in holders.items()}
    rows = []
    for name, bag in bags:
        length = math.sqrt(sum((n * idf[t]) ** 2 for t, n in bag.items()))
        rows += [(name, t, n * idf[t] / length, idf[t]) for t, n in bag.items()]
    return rows, math.log(1 + len(bags)) + 1


def telling_terms(rows: list[tuple], least_score: float) -> list[str]:
    """Terms of which a text must have one to reach ``least_score`` anywhere.

    Per template, the weights of all other terms together stay below the score,
    so no text without a telling term can be lost.
    """
    chosen = set()
    for name in {row[0] for row in rows}:
        rest = 0.0
        for _, term, weight, _ in sorted((r for r in rows if r[0] == name), key=lambda r: r[2]):
            rest += weight**2
            if rest >= least_score**2 * 0.999:
                chosen.add(term)
    return sorted(chosen)


def _lookup(entries: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for item in sorted(entries.items()) for x in item])


def _best_licence(units: DataFrame, unit: Column, templates: tuple, least_score: float) -> DataFrame:
    """The most similar template of every path's text units.

    The templates are few and fixed, so their weights are literals and each
    unit's cosines are worked out where it is read; only matches are shuffled.
    """
    rows, other = template_weights(templates)
    idf = _lookup({term: value for _, term, _, value in rows})
    telling = F.array(*map(F.lit, telling_terms(rows, least_score)))
    terms = F.filter(F.split(F.lower(unit), _SPLIT), lambda t: t != "")

    def total(values: Column, of) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, t: acc + of(t))

    dots = []
    for name, _ in templates:
        weights = _lookup({t: w * value for licence, t, w, value in rows if licence == name})
        dots.append(F.struct(
            total(F.col("terms"), lambda t, w=weights: F.coalesce(w[t], F.lit(0.0))).alias("dot"),
            F.lit(name).alias("licence")))
    # No template can score more than all of a unit's terms at their best weight.
    most: dict[str, float] = {}
    for _, term, weight, value in rows:
        most[term] = max(most.get(term, 0.0), weight * value)
    best_weights = _lookup(most)
    ceiling = total(F.col("terms"), lambda t: F.coalesce(best_weights[t], F.lit(0.0)))
    # Counting every term once gives a lower bound of the length, which settles
    # nearly all units before their terms are counted.
    once = F.sqrt(total(F.array_distinct("terms"), lambda t: F.pow(
        F.coalesce(idf[t], F.lit(other)), F.lit(2.0))))
    length = F.sqrt(total(F.array_distinct("terms"), lambda t: F.pow(
        F.coalesce(idf[t], F.lit(other))
        * (F.size("terms") - F.size(F.array_remove("terms", t))), F.lit(2.0))))
    # Filters are not moved below explode, so every unit is split only once.
    return (units.select("path", F.explode(F.array(terms)).alias("terms"))
            .where(F.arrays_overlap("terms", telling) & (ceiling >= once * least_score))
            .withColumn("best", F.array_max(F.array(*dots)))
            .where(F.col("best.dot") >= once * least_score)
            .select("path", "best.licence", (F.col("best.dot") / length).alias("score"))
            .where(F.col("score") >= least_score)
            .groupBy("path").agg(F.max(F.struct("score", "licence")).alias("best"))
            .select("path", "best.licence", "best.score"))


def _best_passage(files: DataFrame, passages: tuple, least_score: float) -> DataFrame:
    """Passages of the files' texts that resemble a template of several lines.

    Line breaks and comment signs do not count.  Wherever a text has the first
    words of a template, as many terms as the template has are compared.
    """
    rows, other = template_weights(tuple((str(k), text) for k, (_, _, text) in enumerate(passages)))
    idf = _lookup({term: value for _, term, _, value in rows})
    known = []
    for k, (name, n_first, text) in enumerate(passages):
        terms = _terms(text)
        known.append(F.struct(
            F.lit(name).alias("licence"), F.lit(f" {' '.join(terms[:n_first])} ").alias("first"),
            F.lit(len(terms)).alias("size"),
            _lookup({t: w * value for at, t, w, value in rows if at == str(k)}).alias("weights")))
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), f"(?:{_SPLIT})+", " "), F.lit(" "))
    pieces = F.split("plain", F.concat(F.lit(r"\Q"), F.col("t.first"), F.lit(r"\E")))
    terms = F.slice(F.split(F.trim(F.concat("t.first", "piece")), " "), F.lit(1), F.col("t.size"))
    dot = F.aggregate("terms", F.lit(0.0), lambda acc, t: acc + F.coalesce(
        F.col("t.weights")[t], F.lit(0.0)))
    length = F.sqrt(F.aggregate(F.array_distinct("terms"), F.lit(0.0), lambda acc, t: acc + F.pow(
        F.coalesce(idf[t], F.lit(other))
        * (F.size("terms") - F.size(F.array_remove("terms", t))), F.lit(2.0))))
    return (files.where(F.col("text").rlike(_PASSAGE_WORDS))
            .select("path", F.explode(F.array(plain)).alias("plain"))
            .select("path", "plain", F.explode(F.array(*known)).alias("t"))
            .where(F.col("plain").contains(F.col("t.first")))
            .select("path", "t", F.posexplode(pieces).alias("n", "piece")).where("n > 0")
            .select("path", "t", F.explode(F.array(terms)).alias("terms"))
            .select("path", "t.licence", (dot / length).alias("score"))
            .where(F.col("score") >= least_score))


def _identifiers(files: DataFrame) -> DataFrame:
    """Licences that the files name by SPDX identifier, without "only" or "or later"."""
    found = F.explode(F.regexp_extract_all("text", F.lit(_SPDX), F.lit(1)))
    return (files.where(F.col("text").contains("SPDX-License-Identifier:"))
            .select("path", found.alias("licence"))
            .where(~F.col("licence").isin("NONE", "NOASSERTION"))
            .select("path", F.regexp_replace("licence", r"(-only|-or-later|\+)(?![\w.-])", "")
                    .alias("licence"), F.lit(1.0).alias("score")))


def scan_licences(files: DataFrame, path_column: str = "path", text_column: str = "text",
                  templates: tuple = TEMPLATES, passages: tuple = PASSAGES,
                  least_score: float = 0.7) -> DataFrame:
    """Find the licence of every file.

    Each line of a text is compared with the templates, and its longer passages
    with standard headers and licence texts, by the cosine of their TF-IDF
    vectors; an SPDX identifier counts as it is.  A file without a notice of its
    own takes the licence of the nearest directory above it that has a licence
    file (named LICENSE, COPYING or NOTICE).  Ties go to the name that sorts last.

    Returns per row the path, ``licence`` and ``score`` (null if none applies)
    and ``origin``: ``own``, ``inherited`` or ``none``.  Null or empty texts have
    no notice, a null path inherits nothing; rows that repeat a path share the
    best notice found under it.
    """
    rows = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    named = rows.where("path is not null")
    lines = named.select("path", F.explode(F.split("text", "\n")).alias("line"))
    own = stored(
        _best_licence(lines, F.col("line"), templates, least_score)
        .unionByName(_best_passage(named, passages, least_score)).unionByName(_identifiers(named))
        .groupBy("path").agg(F.max(F.struct("score", "licence")).alias("best"))
        .select("path", "best.licence", "best.score"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    kept = (own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder"))
            .agg(F.max(F.struct("score", "licence")).alias("from_folder")))
    parts = F.split("folder", "/")
    folders = rows.where("path is not null").select(folder.alias("folder")).distinct()
    above = (folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/")
                           .alias("up")))).alias("a"))
             .select("folder", "a.depth", "a.up"))
    nearest = (above.join(kept.withColumnRenamed("folder", "up"), "up")
               .groupBy("folder").agg(F.max(F.struct("depth", "from_folder")).alias("n"))
               .select("folder", F.col("n.from_folder").alias("inherited")))
    return (rows.select("path", folder.alias("folder"))
            .join(own, "path", "left").join(nearest, "folder", "left")
            .select(F.col("path").alias(path_column),
                    F.coalesce("licence", "inherited.licence").alias("licence"),
                    F.coalesce("score", "inherited.score").alias("score"),
                    F.when(F.col("licence").isNotNull(), "own")
                    .when(F.col("inherited").isNotNull(), "inherited")
                    .otherwise("none").alias("origin")))
