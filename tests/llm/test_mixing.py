from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm import queries
from coachyard.llm.mixing import Mixture
from coachyard.llm.quotas import allocate_words, compute_source_targets
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import make_df, sample_folder, collect_sorted

PATTERNS = [("a",), ("a", "b"), ("b", "c")]
ARCS = [(pattern, source) for pattern in PATTERNS for source in pattern]
SMALL_TRIPLE_STRATEGY = st.tuples(*[st.integers(0, 3)] * 3)


def test_excess_is_redistributed_until_no_source_exceeds_its_limit():
    limits = {"a": 10, "b": 55, "c": 1000, None: 1000, "unweighted": 9}
    targets = compute_source_targets(limits, {"a": 5, "b": 2, "c": 1, None: 1}, 135)
    assert targets == {"a": 10, "b": 55, "c": 35, None: 35, "unweighted": 0}
    assert compute_source_targets({"a": 10}, {"a": 1}, 99) == {"a": 10}


@settings(deadline=None)
@given(SMALL_TRIPLE_STRATEGY, SMALL_TRIPLE_STRATEGY)
def test_allocation_maximizes_words_then_minimizes_repeats(
    pattern_sizes, source_quotas
):
    sizes = dict(zip(PATTERNS, pattern_sizes))
    quotas = dict(zip("abc", source_quotas))

    def score_allocation(allocation: tuple[int, ...]) -> tuple[int, int]:
        pattern_totals = Counter()
        source_totals = Counter()
        for (pattern, source), amount in zip(ARCS, allocation):
            pattern_totals[pattern] += amount
            source_totals[source] += amount
        if any(pattern_totals[p] > 2 * sizes[p] for p in sizes) or any(
            source_totals[s] > quotas[s] for s in source_totals
        ):
            return -1, 0
        return sum(allocation), -sum(
            max(pattern_totals[p] - sizes[p], 0) for p in sizes
        )

    flow = allocate_words(sizes, quotas, max_repeats=2)
    best_score = max(map(score_allocation, product(range(4), repeat=len(ARCS))))
    assert (
        score_allocation(tuple(flow[pattern][source] for pattern, source in ARCS))
        == best_score
    )


def test_multi_source_documents_are_assigned_to_avoid_repeats(spark):
    memberships = [["web"], ["web", "news"], ["news", "web", "news"], ["web"], [], None]
    rows = [(n, generate_text(n, 10), memberships[n % 6]) for n in range(60)]
    mixture = Mixture(
        make_df(spark, "doc_id text source", rows), {"news": 1, "web": 1}, share=2 / 3
    )
    expected_sources = [["web"], ["news"], ["news"], ["web"], [], []] * 10
    assert collect_sorted(mixture.decisions(), "doc_id", "taken_for") == list(
        enumerate(expected_sources)
    )


def test_sample_meets_targets_within_half_a_document(spark):
    mix_df = queries.source_mix(spark, sample_folder("sf0.01"))
    texts = collect_sorted(read_sample_table("documents"), "doc_id", "text")
    assert collect_sorted(mix_df, "doc_id", "size") == [
        (n, len(text.encode().split())) for n, text in texts
    ]
    assert mix_df.filter("taken NOT IN (0, size, 2 * size, 3 * size)").isEmpty()
    select_list = "source, source_size, target, sum(size), sum(taken), max(size)"
    source_stats = collect_sorted(
        spark.sql(f"SELECT {select_list} FROM {{mix}} GROUP BY ALL", mix=mix_df)
    )
    target_weight_ratios = set()
    for n, (
        _,
        source_size,
        target,
        total_words,
        sampled_words,
        max_doc_size,
    ) in enumerate(source_stats):
        assert source_size == total_words and target <= 3 * source_size
        assert abs(sampled_words - target) <= max_doc_size / 2 + 1
        if target < 3 * source_size:
            target_weight_ratios.add(round(target / (5, 2, 1)[n % 3], 6))
    assert len(target_weight_ratios) == 1
    assert sum(row[2] for row in source_stats) == pytest.approx(
        sum(row[1] for row in source_stats)
    )


def test_result_depends_on_seed_but_not_partitioning(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(
        spark, [(n, generate_text(n, 1 + n % 9), "ab"[n % 4 == 0]) for n in range(400)]
    )

    def collect_mixture(df, seed: int) -> list[tuple]:
        return collect_sorted(Mixture(df, {"a": 1, "b": 1}, seed=seed).documents())

    assert (
        collect_mixture(docs_df, 1)
        == collect_mixture(docs_df.repartition(5), 1)
        != collect_mixture(docs_df, 2)
    )


def test_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, long_text, "a"),
        (4, "x y", None),
        (4, "x y", None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (None, "z", "Z"), (5, "", "empty")])
    )
    mixture = queries.build_default_mixture(docs_df)
    assert mixture.targets == {"Z": 3, "a": 199_990, "empty": 0, None: 12}
    mix_df = mixture.documents()
    assert mix_df.columns == docs_df.columns
    copy_counts = Counter(collect_sorted(mix_df, "doc_id", "size"))
    assert copy_counts == {(None, "my size"): 3, (3, "my size"): 1, (4, "my size"): 6}


def test_empty_input(spark):
    mixture = queries.build_default_mixture(documents(spark, []))
    assert mixture.documents().isEmpty() and mixture.sources().isEmpty()


def test_handles_high_cardinality_sources(spark):
    num_hosts = 200_001
    docs_df = spark.range(num_hosts).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 7) AS text",
        "format_string('h%06d', id) AS source",
    )
    sizes = {f"h{n:06d}": 1 + n % 7 for n in range(num_hosts)}
    weights = {host: (5, 2, 1)[n % 3] for n, host in enumerate(sizes)}
    limits = {host: 3 * size for host, size in sizes.items()}
    targets = compute_source_targets(limits, weights, sum(sizes.values()))
    mixture = queries.build_default_mixture(docs_df)
    assert mixture.targets == targets
    copy_counts = Counter(mixture.documents().toArrow()["source"].to_pylist())
    assert all(
        abs(copy_counts[h] * size - targets[h]) <= size / 2 + 1
        for h, size in sizes.items()
    )


def test_raises_when_max_patterns_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_patterns"):
        Mixture(documents(spark, [(1, "x", "a"), (2, "y", "b")]), {}, max_patterns=1)
