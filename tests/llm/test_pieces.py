import sys
from itertools import product

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm.pieces import SPLIT_PATTERN, pretokenize

FRAGMENTS = [
    *"'' stmdSxé字7٣.🚌\x00\x1c\t\n\x85\xa0\u3000",
    "re",
    "ve",
    "ll",
    "r",
    "l",
    "  ",
]


def reference_regex_split(texts: list[str]) -> list[list[bytes]]:
    pattern = regex.compile(SPLIT_PATTERN)
    return [[piece.encode() for piece in pattern.findall(text)] for text in texts]


def test_pretokenize_matches_regex_for_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'sl1. \n", repeat=length)
    ]
    assert pretokenize(pa.array(texts)).to_pylist() == reference_regex_split(texts)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_pretokenize_is_independent_of_adjacent_texts(texts):
    sliced_texts = pa.array(["a'", *texts, "s"]).slice(1, len(texts))
    assert pretokenize(sliced_texts).to_pylist() == reference_regex_split(texts)


def test_character_classes_match_regex_for_all_code_points():
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    texts = pa.array([text])
    assert pretokenize(texts).equals(pretokenize(texts, f"(?:{SPLIT_PATTERN})"))


def test_pretokenize_with_custom_pattern():
    pieces = pretokenize(pa.array(["12345 é", ""]), r"(\d){1,3}|\D")
    assert pieces.to_pylist() == [[b"123", b"45", b" ", "é".encode()], []]
