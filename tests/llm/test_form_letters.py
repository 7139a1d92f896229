"""Many texts made from one form, on letters made up for the test."""

from __future__ import annotations

import random

from tablesift.llm import near_duplicates
from tests.llm.test_texts import DOCS, groups_by_force


def test_letters_of_one_form_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(5)
    form = [f"w{draw.randrange(5000)}" for _ in range(300)]

    def letter(edits: dict[int, str]) -> str:
        return " ".join(edits.get(k, w) for k, w in enumerate(form))

    # Two letters are about 82 % similar, but some share most of their edits.
    rows, edits = [], {}
    for k in range(90):
        if k % 9 != 1:
            edits = {}
        edits = edits | {place: f"e{k}x{place}" for place in draw.sample(range(300), 1 if edits else 5)}
        rows.append((k, letter(edits)))
    rows += [(200 + k, " ".join(form[:60 + k * 5])) for k in range(8)]
    compared = []
    confirmed = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: compared.append(
        pairs.count()) or confirmed(pairs, *rest))
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, DOCS), shingle_words=3, percent=85).collect()
    expected, _ = groups_by_force(rows, 3, 85)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert 1 < len(set(expected.values())) < len(rows)
    # Beyond the comparisons with centres, only letters with common edits meet.
    assert compared[1] < 500        # of 4,753 pairs
