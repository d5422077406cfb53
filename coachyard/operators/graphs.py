"""Graph algorithms implemented as iterative joins.

The number of iterations grows logarithmically with the length of the longest path. Each iteration
is materialized to shared storage, so losing an executor costs at most one iteration. Its output is
deleted once the next iteration completes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from coachyard.functions.money import TOTAL_TYPE
from coachyard.sources.scratch import (
    drop_materialized,
    materialize,
    materialized,
    replace_materialized,
)

ROOTED = "ROOTED"
BROKEN = "BROKEN"
CIRCULAR = "CIRCULAR"

# Path doubling is used only while it produces at most this many candidates per known path.
DOUBLING_GROWTH = 4
CANDIDATES_PER_SALT = 1_000_000


@materialized
def connected_components(edges: DataFrame, edges_at_once: int = 1_000_000) -> DataFrame:
    """Return one ``(node, component)`` row per node of the undirected edges ``(a, b)``.

    Each component is labeled with one of its nodes. Every iteration rehashes the nodes and merges
    each into the lowest-hash node it is known to be connected to, shrinking the graph by at least a
    constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        seed = len(mappings)
        mapping = materialize(
            _contract_local_components(edges, seed, edges_at_once)
            .groupBy("node")
            .agg(F.expr(f"min_by(winner, xxhash64({seed}, winner)) AS component"))
        )
        mappings.append(mapping)
        relabeled = edges
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            relabeled = relabeled.join(mapping, F.col(endpoint) == F.col("node"))
            relabeled = relabeled.selectExpr(f"component AS {endpoint}", other_endpoint)
        edges = replace_materialized(edges, _normalize_edges(relabeled))

    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _contract_local_components(
    edges: DataFrame, seed: int, edges_at_once: int
) -> DataFrame:
    """Map each ``node`` to the lowest-hash node (``winner``) it reaches in a bounded edge chunk.

    Like a map-side combine, this needs no shuffle and saves many iterations.
    """

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, *hashes = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        _, first_indices, ranks = np.unique(
            np.concatenate(hashes), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = ranks.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        return pa.record_batch({"node": nodes, "winner": nodes[parents]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_at_once:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    return hashed_edges.mapInArrow(contract_partition, "node bigint, winner bigint")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def resolve_hierarchy(links: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links to their roots, one row per node. A root is its own parent.

    ``state`` is ROOTED, BROKEN (a parent is missing) or CIRCULAR. Rooted nodes also get their
    ``root``, ``depth`` and number of ``descendants``.
    """
    is_rooted = f"state = '{ROOTED}'"
    return _resolve_ancestors(
        links, is_root="node = parent", count_descendants=True
    ).selectExpr(
        "node",
        "parent",
        f"coalesce(state, '{CIRCULAR}') AS state",
        f"if({is_rooted}, ancestor, NULL) AS root",
        f"if({is_rooted}, depth, NULL) AS depth",
        f"if({is_rooted}, below - 1, NULL) AS descendants",
    )


def find_broken_chains(links: DataFrame) -> DataFrame:
    """Return nodes with a missing ancestor. The longest broken chain bounds the iteration count."""
    chains = _resolve_ancestors(links, is_root="false", count_descendants=False)
    return chains.filter(f"state = '{BROKEN}'").select("node")


def _resolve_ancestors(
    links: DataFrame, is_root: str, count_descendants: bool
) -> DataFrame:
    """Resolve ancestors by pointer doubling.

    Each iteration doubles the distance from an unresolved node to its ``ancestor``. ``below``
    counts the nodes in its subtree that are closer than that distance.
    """
    initial = links.selectExpr(
        "node",
        "parent",
        "parent AS ancestor",
        "bigint(node != parent) AS depth",
        f"if({is_root}, '{ROOTED}', NULL) AS state",
        "bigint(1) AS below",
    )
    (chains, unresolved_count), previous_count = (
        _materialize_and_count_unresolved(initial),
        None,
    )
    # Each iteration resolves at least one node until only circular chains remain.
    while unresolved_count not in (0, previous_count):
        previous = chains
        previous_count = unresolved_count
        chains, unresolved_count = _materialize_and_count_unresolved(
            _double_pointers(previous, count_descendants)
        )
        drop_materialized(previous)
    return chains


def _materialize_and_count_unresolved(chains: DataFrame) -> tuple[DataFrame, int]:
    """Materialize an iteration and count its unresolved nodes during the write."""
    observation = Observation()
    materialized_df = materialize(
        chains.observe(observation, F.count_if(F.isnull("state")).alias("open"))
    )
    return materialized_df, observation.get.get("open", 0)


def _double_pointers(chains: DataFrame, count_descendants: bool) -> DataFrame:
    unresolved = chains.filter("state IS NULL")
    ancestors = chains.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, state) AS ahead"
    )
    advanced = unresolved.join(ancestors, "ancestor", "left").selectExpr(
        "node",
        "parent",
        "ahead.ancestor AS ancestor",
        "depth + ahead.depth AS depth",
        f"if(ahead IS NULL, '{BROKEN}', ahead.state) AS state",
        "below",
    )
    doubled = chains.filter("state IS NOT NULL").unionByName(advanced)
    if not count_descendants:
        return doubled
    increments = unresolved.groupBy(F.col("ancestor").alias("node")).agg(
        F.sum("below").alias("gain")
    )
    joined = doubled.join(increments, "node", "left")
    return joined.withColumn("below", F.expr("below + zeroifnull(gain)")).drop("gain")


def shortest_paths(legs: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over directed ``(origin, target, length)`` legs.

    Lengths must be positive. Each connected pair gets its minimum total ``length`` and,
    independently, its ``fewest_legs``. An optimal path of more than n legs has an optimal prefix of
    exactly n legs, so each iteration extends only those prefixes. In a sparse graph they are
    extended by all known paths, which doubles n. In a dense graph that would be cubic, but few
    iterations are needed anyway, so they are extended by direct legs.
    """
    direct_legs = legs.groupBy("origin", "target").agg(
        F.min("length").cast(TOTAL_TYPE).alias("length")
    )
    paths, max_legs = (
        materialize(direct_legs.selectExpr("*", "1 AS legs", "1 AS fewest_legs")),
        1,
    )
    while True:
        is_prefix, is_leg = (
            F.expr(f"{n} IN (legs, fewest_legs)") for n in (max_legs, 1)
        )
        stop_counts = materialize(_count_paths_by_stop(paths, is_prefix, is_leg))
        path_count, candidate_count = stop_counts.selectExpr(
            "sum(paths_out)", "sum(heads_in * paths_out)"
        ).first()
        if not candidate_count:
            drop_materialized(stop_counts)
            return paths.drop("legs")
        if candidate_count <= DOUBLING_GROWTH * path_count:
            suffixes, suffix_count_col, max_legs = paths, "paths_out", 2 * max_legs
        else:
            suffixes, suffix_count_col, max_legs = (
                paths.filter(is_leg),
                "legs_out",
                max_legs + 1,
            )
        salts_sql = f"least(ceil(heads_in * {suffix_count_col} / {CANDIDATES_PER_SALT}), heads_in) AS salts"
        extended = _extend_paths(
            paths.filter(is_prefix), suffixes, stop_counts.selectExpr("stop", salts_sql)
        )
        paths = replace_materialized(
            paths,
            paths.unionByName(extended)
            .groupBy("origin", "target")
            .agg(
                F.expr("min(struct(length, legs)) AS best"),
                F.expr("min(fewest_legs) AS fewest"),
            )
            .selectExpr("origin", "target", "best.*", "fewest AS fewest_legs"),
        )
        drop_materialized(stop_counts)


def _count_paths_by_stop(
    paths: DataFrame, is_prefix: Column, is_leg: Column
) -> DataFrame:
    """Count the incoming prefixes, outgoing paths and outgoing legs at each stop."""
    incoming = paths.filter(is_prefix).selectExpr(
        "target AS stop", "true AS arrives", "false AS is_leg"
    )
    outgoing = paths.select("origin", F.lit(False), is_leg)
    return (
        incoming.union(outgoing)
        .groupBy("stop")
        .agg(
            F.count_if("arrives").alias("heads_in"),
            F.count_if(~F.col("arrives")).alias("paths_out"),
            F.count_if("is_leg").alias("legs_out"),
        )
    )


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Join prefixes to suffixes at each stop, salting a hub's prefixes into ``salts`` buckets.

    Adaptive execution sees only this join's small input, not the fan-out at a hub. Every prefix has
    a suffix; the left join is there to prevent the salted prefixes from being broadcast.
    """
    costs_sql = "struct(length, legs, fewest_legs)"
    stops = stops.filter("salts > 0")
    prefixes = prefixes.selectExpr(
        "origin", "target AS stop", f"{costs_sql} AS head"
    ).join(stops, "stop")
    suffixes = suffixes.selectExpr(
        "origin AS stop", "target", f"{costs_sql} AS tail"
    ).join(stops, "stop")
    prefixes = prefixes.selectExpr("*", "pmod(xxhash64(origin), salts) AS salt")
    suffixes = suffixes.selectExpr("*", "explode(sequence(0, salts - 1)) AS salt")
    num_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prefixes.repartition(num_partitions, "stop", "salt")
        .join(suffixes, ["stop", "salt"], "left")
        .filter("origin IS DISTINCT FROM target")
        .selectExpr(
            "origin",
            "target",
            f"cast(head.length + tail.length AS {TOTAL_TYPE}) AS length",
            "head.legs + tail.legs AS legs",
            "head.fewest_legs + tail.fewest_legs AS fewest_legs",
        )
    )
