"""Tests for graph algorithms on long paths, stars and cycles."""

from itertools import pairwise, product
from random import Random

import pytest

from coachyard.operators import graphs
from coachyard.operators.graphs import (
    find_broken_chains,
    connected_components,
    resolve_hierarchy,
    shortest_paths,
)
from tests.support import make_df, collect_sorted


@pytest.mark.parametrize("chunk", [1, 50, 10_000])
def test_connected_components_on_path_star_and_cycle(spark, configure, chunk):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(chunk))
    path = list(range(-150, 150))
    star = range(1000, 1300)
    cycle = [2**62, 5000, 5001]
    edges = [*pairwise(path), *((1200, leaf) for leaf in star), *pairwise(cycle * 2)]
    components = {}
    for node, label in collect_sorted(
        connected_components(make_df(spark, "a b", edges), chunk)
    ):
        components.setdefault(label, []).append(node)
    assert sorted(components.values()) == [path, list(star), sorted(cycle)]
    assert all(label in nodes for label, nodes in components.items())


def test_hierarchy_matches_naive_parent_traversal(spark):
    rng = Random(0)
    parents = {0: 0, **{n: n - 1 for n in range(1, 70)}}
    parents |= {n: n + 1 for n in range(100, 140)}
    parents |= {200 + n: 200 + (n + 1) % 16 for n in range(16)}
    for node in range(300, 500):
        parents[node] = rng.choice([3, rng.choice(list(parents))])

    def traverse_parents(node: int) -> tuple[str, list[int]]:
        chain = [node]
        while (parent := parents[chain[-1]]) in parents and parent not in chain:
            chain.append(parent)
        if parent == chain[-1]:
            return "ROOTED", chain
        return "CIRCULAR" if parent in parents else "BROKEN", chain

    traversals = {node: traverse_parents(node) for node in parents}
    expected = []
    for node, (state, chain) in traversals.items():
        descendant_count = sum(
            node in other_chain[1:] for _, other_chain in traversals.values()
        )
        details = (
            (chain[-1], len(chain) - 1, descendant_count)
            if state == "ROOTED"
            else (None, None, None)
        )
        expected.append((node, parents[node], state, *details))

    edges = make_df(spark, "node parent", list(parents.items()))
    assert collect_sorted(resolve_hierarchy(edges)) == expected
    assert collect_sorted(find_broken_chains(edges)) == [
        row[:1] for row in expected if row[2] == "BROKEN"
    ]


@pytest.mark.parametrize("shape", ["chain", "hub"])
def test_shortest_paths_match_floyd_warshall(spark, monkeypatch, shape):
    monkeypatch.setattr(graphs, "CANDIDATES_PER_SALT", 50)
    rng, nodes = Random(0), range(36)
    edges = [(a, a + 1, 1) for a in nodes[:-1]]
    if shape == "hub":
        edges = [
            (*endpoints, 40)
            for node in nodes[1:]
            for endpoints in ((0, node), (node, 0))
        ]
    edges += [(*rng.sample(nodes[:25], 2), rng.randint(1, 60)) for _ in range(14)]

    def floyd_warshall(weight_fn) -> dict:
        distances = {}
        for origin, target, length in edges:
            distances[origin, target] = min(
                weight_fn(length), distances.get((origin, target), 999)
            )
        for via, origin, target in product(nodes, repeat=3):
            if (
                origin != target
                and (origin, via) in distances
                and (via, target) in distances
            ):
                candidate = distances[origin, via] + distances[via, target]
                distances[origin, target] = min(
                    candidate, distances.get((origin, target), candidate)
                )
        return distances

    lengths = floyd_warshall(lambda length: length)
    hops = floyd_warshall(lambda length: 1)
    paths = shortest_paths(make_df(spark, "origin target length", edges))
    assert collect_sorted(paths) == sorted(
        (*pair, lengths[pair], hops[pair]) for pair in lengths
    )
