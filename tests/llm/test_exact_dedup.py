import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coachyard.catalog import load_sql
from coachyard.llm import golomb, queries
from coachyard.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    flag_duplicate_candidates,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    query_tables,
    read_sample_table,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_folder, collect_sorted

LONG_TEXT = generate_text(0, 300_000)
EDGE_CASE_ROWS = [
    (1, "Same Text"),
    (2, "same text"),
    (None, "SAME TEXT"),
    (3, "É"),
    (4, "é"),
    (5, None),
    (6, ""),
    (7, "twice"),
    (7, "twice"),
    (8, LONG_TEXT),
    (9, LONG_TEXT.upper()),
    (10, LONG_TEXT + "."),
    (None, "nameless"),
]


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 50), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_code_length_is_close_to_entropy():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7


def test_sample_matches_sql(spark):
    expected = query_tables(
        load_sql("exact_duplicates"), documents=read_sample_table("documents")
    )
    assert_same_rows(queries.exact_duplicates(spark, sample_folder("sf0.01")), expected)


def test_matches_sql_with_fingerprint_collisions_and_skew(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 700}") for n in range(1500)]
    actual_df = find_exact_duplicates(
        documents(spark, rows).repartition(5), spare_bits=0
    )
    expected = query_tables(
        load_sql("exact_duplicates"), documents=table(DOCUMENTS_SCHEMA, rows)
    )
    assert_same_rows(actual_df, expected)


def test_duplicate_candidates_have_few_false_positives(spark):
    rows = [(n, f"text {n % 2900}") for n in range(3000)]
    flagged_df = flag_duplicate_candidates(
        documents(spark, rows).repartition(4), "text", spare_bits=10
    )
    candidate_ids = {
        row.doc_id for row, is_candidate in flagged_df.collect() if is_candidate
    }
    assert {*range(100), *range(2900, 3000)} <= candidate_ids
    assert len(candidate_ids) < 220


def test_edge_case_rows(spark):
    actual = find_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    ).toArrow()
    assert collect_sorted(actual, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 9, 2, False),
        (9, 9, 2, True),
        (10, 10, 1, True),
    ]
    assert (
        dict(collect_sorted(actual, "doc_id", "text_sha256"))[5]
        == hashlib.sha256().hexdigest()
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_exact_duplicates(docs_df).toArrow()
    assert deduplicated.column_names == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated, "doc_id")] == [
        None,
        2,
        3,
        4,
        6,
        7,
        9,
        10,
    ]
    assert set(collect_sorted(deduplicated)) <= set(collect_sorted(docs_df))


def test_sorted_input_with_empty_partitions_and_complex_types(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = (
        spark.range(2000, numPartitions=20)
        .filter("id >= 1000")
        .selectExpr(
            "id AS doc_id",
            "string(id % 900) AS text",
            "map(id, timestamp_micros(id)) AS `a.b`",
        )
    )
    for df in (docs_df, docs_df.orderBy("text")):
        assert collect_sorted(drop_exact_duplicates(df), "doc_id") == list(
            zip(range(1100, 2000))
        )


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
