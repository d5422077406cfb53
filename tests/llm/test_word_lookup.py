import random

import pyarrow as pa
import pytest

from coachyard.llm import word_lookup
from coachyard.llm.word_lookup import look_up_words

UNKNOWN = 7


def run_word_lookup(
    spark, texts: list[str], vocabulary: dict[str, int], **kwargs
) -> dict[int, list]:
    rows = [(row_id, text.encode()) for row_id, text in enumerate(texts)]
    results = look_up_words(
        spark.createDataFrame(rows, "row bigint, text binary"),
        spark.createDataFrame([*vocabulary.items()], "word string, token bigint"),
        UNKNOWN,
        **kwargs,
    ).collect()
    assert len(results) == len({row_id for row_id, _ in results})
    return {row_id: memoryview(tokens).cast("q").tolist() for row_id, tokens in results}


@pytest.mark.parametrize("bucket_bytes", [20, word_lookup.BUCKET_BYTES])
def test_maps_words_to_token_ids_in_order(spark, bucket_bytes):
    words = ["é\u00a0x", "a\0b", "z" * 500, *(f"w{n}" for n in range(300))]
    vocabulary = {word: 2**40 + n for n, word in enumerate(words[:200])} | {"unused": 1}
    texts = [random.Random(size).choices(words, k=size) for size in range(40)]
    actual = run_word_lookup(
        spark, [*map(" ".join, texts)], vocabulary, bucket_bytes=bucket_bytes
    )
    expected_tokens = [
        [vocabulary.get(word, UNKNOWN) for word in text] for text in texts
    ]
    assert actual == {row_id: ids for row_id, ids in enumerate(expected_tokens) if ids}


def test_empty_vocabulary_or_texts(spark):
    assert run_word_lookup(spark, ["a b"], {}) == {0: [UNKNOWN, UNKNOWN]}
    assert run_word_lookup(spark, [], {"a": 1}) == {}


def test_supports_large_arrow_types(spark, configure):
    configure("spark.sql.execution.arrow.useLargeVarTypes", "true")
    assert run_word_lookup(spark, ["a b a"], {"a": 1, "c": 2}) == {0: [1, UNKNOWN, 1]}


def test_deduplicates_word_lookups_within_chunk():
    batch = pa.record_batch(
        {"row": range(1000), "text": [b"common w%d" % n for n in range(1000)]}
    )
    (bucketed,) = word_lookup._bucket_texts(4, [batch])
    assert len(bucketed) == 5
    assert b" ".join(bucketed["words"].to_pylist()).split().count(b"common") == 1
