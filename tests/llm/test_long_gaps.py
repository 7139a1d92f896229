"""White-space runs too long for the tokenizer library's pattern matcher."""

from __future__ import annotations

import pytest

from tablesift.llm import bpe


@pytest.fixture(scope="module")
def own():
    with open(bpe.rank_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return bpe.codec(f.read())


@pytest.mark.parametrize("gap", [" ", "\n", " \t"])
@pytest.mark.parametrize("after", ["", "end", "é!"])
def test_long_gap_gives_the_ids_of_one_call(own, gap, after):
    text = "It's" + gap * 60_000 * (3 - len(gap)) + after + "  more " + gap * 110_000
    assert own.encode(text).tolist() == own.encoding.encode_ordinary(text)


def test_two_million_spaces(own):
    text = "start" + " " * 2_000_000 + "end"
    assert own.decode(own.encode(text).tolist()) == text.encode()
