import math

import numpy as np

from coachyard.catalog import load_sql
from coachyard.llm import queries, search
from coachyard.llm.search import top_k
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    query_tables,
    read_sample_table,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_folder, collect_sorted


def make_embeddings_df(spark, rows: list[tuple]):
    return with_clashing_columns(spark.createDataFrame(table(EMBEDDINGS_SCHEMA, rows)))


def test_nearest_vectors_match_sql_on_sample_data(spark):
    expected = query_tables(
        load_sql("nearest_vectors"), embeddings=read_sample_table("embeddings", "sf0.1")
    )
    assert_same_rows(queries.nearest_vectors(spark, sample_folder("sf0.1")), expected)


def test_ties_across_tiles_blocks_and_merge_levels_match_sql(spark, monkeypatch):
    for name, size in {
        "TILE_QUERIES": 3,
        "TILE_CANDIDATES": 16,
        "MERGE_FAN_IN": 2,
    }.items():
        monkeypatch.setattr(search, name, size)
    rng = np.random.default_rng(0)
    rows = [
        (
            int(n),
            [0.5, 0.5, -0.5] if n % 3 == 0 else (rng.integers(-2, 3, 3) / 4).tolist(),
        )
        for n in rng.permutation(900) - 100
    ]
    embeddings_df = make_embeddings_df(spark, rows).repartition(7)
    result_df = top_k(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, 5, block_bytes=800
    )
    expected = query_tables(
        load_sql("nearest_vectors"), embeddings=table(EMBEDDINGS_SCHEMA, rows)
    )
    assert_same_rows(result_df, expected)


def test_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, [9, None]),
        (3, [9, math.nan]),
        (4, [9, 9, math.inf]),
        (None, [9]),
    ]
    valid_rows = [
        (0, [1, 2]),
        (5, []),
        (6, [3]),
        (6, [3]),
        (7, [-0.5, 1, *[7] * 100_000]),
    ]
    queries_df = make_embeddings_df(
        spark, [valid_rows[0], valid_rows[0], *invalid_rows]
    )
    result_df = top_k(
        queries_df, make_embeddings_df(spark, invalid_rows + valid_rows), 9, scale=1
    )
    expected_per_query = [(0, 1, 6, 3), (0, 2, 6, 3), (0, 3, 7, 1), (0, 4, 5, 0)]
    assert collect_sorted(result_df) == sorted(expected_per_query * 2)


def test_scores_stay_exact_beyond_float_precision(spark):
    rows = [(0, [2.0**30, 1]), (1, [2.0**30, 1]), (2, [2.0**30, 2]), (3, [2.0**100, 0])]
    result_df = top_k(
        make_embeddings_df(spark, rows[:1]), make_embeddings_df(spark, rows), 3, scale=1
    )
    assert collect_sorted(result_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
    ]


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_df = make_embeddings_df(spark, [(0, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert all(
        top_k(*dfs, 5).isEmpty()
        for dfs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )
