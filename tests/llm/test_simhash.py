import random
import re

import numpy as np
import pytest
import xxhash

from coachyard.llm import queries
from coachyard.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_sample_table,
    table,
    with_clashing_columns,
    write_tables,
)
from tests.support import make_df, collect_sorted

LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, " \t\n"),
    (3, "Two  words"),
    (4, "two\vWORDS"),
    (None, "two words"),
    (5, "a b c d"),
    (5, "a b c d"),
    (6, LONG_TEXT),
    (7, f"{LONG_TEXT} and more"),
    (None, "nameless"),
]


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> list[int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return list(map(find_root, nodes))


def find_near_duplicate_pairs(
    nodes: list[int], fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(nodes[a], nodes[b]) for a, b in pairs]


def test_near_duplicates_match_brute_force_on_sample_data_with_edited_copies(
    spark, tmp_path
):
    texts = read_sample_table("documents")["text"].to_pylist()
    texts += [f"{text} edit {n}" for n in range(3) for text in texts[:100]]
    ids = list(range(len(texts)))
    folder = write_tables(
        tmp_path, documents=table(DOCUMENTS_SCHEMA, list(enumerate(texts)))
    )
    fingerprints = list(map(fingerprint, texts))
    component_ids = reference_connected_components(
        ids, find_near_duplicate_pairs(ids, fingerprints, 3)
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    expected = [
        (n, f"{value:016x}", root)
        for n, value, root in zip(ids, fingerprints, component_ids)
    ]
    assert collect_sorted(queries.near_duplicates(spark, folder)) == expected


@pytest.mark.parametrize("distance, crowded", [(3, 2048), (3, 4), (1, 2048), (5, 100)])
def test_components_match_brute_force_for_chains_and_dense_cluster(
    spark, distance, crowded
):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    fingerprints = [rng.getrandbits(64)]
    fingerprints += [
        flip_bits(fingerprints[0], rng.randint(1, 7), range(40, 64)) for _ in range(200)
    ]
    for _ in range(600):
        fingerprints.append(flip_bits(fingerprints[-1], rng.randint(1, distance + 2)))
    signed = sorted({(value + 2**63) % 2**64 - 2**63 for value in fingerprints})
    df = make_df(spark, "fingerprint", [(value,) for value in signed])
    actual = reference_connected_components(
        signed,
        collect_sorted(find_near_duplicate_edges(df, distance, crowded).distinct()),
    )
    assert actual == reference_connected_components(
        signed, find_near_duplicate_pairs(signed, signed, distance)
    )


def test_edge_case_rows(spark):
    actual = find_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    ).toArrow()
    assert collect_sorted(actual, "doc_id", "component_id") == [
        (None, None),
        (None, 3),
        *[(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5), (6, 6), (7, 6)],
    ]
    unsigned = sorted(value % 2**64 for value in actual["fingerprint"].to_pylist())
    assert unsigned == sorted(fingerprint(text) for _, text in EDGE_CASE_ROWS)


def test_deduplication_keeps_one_original_row_per_component(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduped = drop_near_duplicates(docs_df).toArrow()
    assert deduped.column_names == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduped, "doc_id")] == [
        None,
        1,
        3,
        5,
        6,
    ]
    assert set(collect_sorted(deduped)) <= set(collect_sorted(docs_df))


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
