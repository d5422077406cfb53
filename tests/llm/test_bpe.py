import hashlib
import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm import queries
from coachyard.llm.batches import to_list_array
from coachyard.llm.bpe import Runs, TreeEncoder, encode_documents
from coachyard.llm.pieces import SPLIT_PATTERN, pretokenize
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sample_folder, collect_sorted

AB_BYTES_STRATEGY = st.text("ab", min_size=1, max_size=60).map(str.encode)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_default_tokenizer(spark)


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return tiktoken.Encoding(
        "expected",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks.value,
        special_tokens={},
    ).encode_ordinary


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in data]
    while merge_candidates := [
        (ranks[a + b], n) for n, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, n = min(merge_candidates)
        parts[n : n + 2] = [parts[n] + parts[n + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.tuples(AB_BYTES_STRATEGY, AB_BYTES_STRATEGY), min_size=1),
)
def test_join_matches_encoding_of_concatenation_for_any_ranks(merges, pairs):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    encoder = TreeEncoder(ranks)
    halves = pa.array([half for pair in pairs for half in pair])
    joined = to_list_array(*encoder.join(encoder.encode(Runs.of_bytes(halves))))
    assert joined.to_pylist() == [
        reference_bpe_encode(left + right, ranks) for left, right in pairs
    ]


def test_boundary_merge_can_cascade_through_entire_half():
    halves = Runs(np.array([0] + [1] * 100), np.array([1, 100]))
    assert TreeEncoder({b"a": 0, b"aa": 1}).join(halves).values.tolist() == [
        1
    ] * 100 + [0]


def test_sample_matches_tiktoken_and_round_trips(spark, expected_ids):
    expected = []
    for doc_id, text in collect_sorted(
        read_sample_table("documents"), "doc_id", "text"
    ):
        ids = np.array(expected_ids(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted(queries.token_digests(spark, sample_folder("sf0.01")))
        == expected
    )


def test_encoding_udf_appears_once_in_query_plan(spark, capsys):
    queries.token_digests(spark, sample_folder("sf0.001")).explain()
    assert capsys.readouterr().out.count("round_trip(") == 1


def test_edge_case_rows(spark, tokenizer, expected_ids):
    rng = random.Random(0)
    random_text = "".join(
        chr(rng.randrange(rng.choice([0x80, 0x800]))) for _ in range(9999)
    )
    texts = [
        None,
        "",
        " ",
        "it's  they'LL\n\n x\x1c\x85\0 <|endoftext|> 日本語 🚌🚌 1234567",
        random_text,
    ]
    texts += [
        generate_text(0, 100_000),
        " " + "a" * 20_001,
        generate_text(1, 3000).replace(" ", ""),
        " " * 9999,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "nameless")]
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, rows)), tokenizer
    )
    actual = collect_sorted(
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
    )
    expected = [(n, text or "") for n, text in (rows[-1], *rows[:4], *rows[3:-2])]
    assert actual == [
        (n, expected_ids(text), len(expected_ids(text)), text.encode())
        for n, text in expected
    ]


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_every_code_point(character_class):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    expected = tiktoken.Encoding(
        "bytes", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    ).encode_ordinary(text)
    pieces = pretokenize(pa.array([text]), character_class).flatten()
    assert b"".join(pieces.to_pylist()) == bytes(expected)


def test_newer_unicode_characters_are_not_classified_as_letters(
    spark, tokenizer, expected_ids
):
    texts = [
        "\u088f's",
        "a\U000323b0'll 1\U00011de0't",
        "\uffff\ua7ce've b",
        "it's plain",
    ]
    encoded_df = encode_documents(documents(spark, list(enumerate(texts))), tokenizer)
    assert collect_sorted(encoded_df, "doc_id", "token_ids") == list(
        enumerate(map(expected_ids, texts))
    )


def test_null_ids_decode_to_empty_bytes(spark, tokenizer):
    df = spark.sql("SELECT cast(NULL AS array<int>) AS ids")
    assert collect_sorted(df.select(tokenizer.decode("ids"))) == [(b"",)]


def test_empty_input(spark, tokenizer):
    assert encode_documents(documents(spark, []), tokenizer).collect() == []
