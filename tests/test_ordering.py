"""Test sliced running aggregates, row numbering, as-of joins and medians against plain Python."""

import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from coachyard.operators.as_of import (
    with_latest_event,
    with_running_min,
    with_next_event,
)
from coachyard.operators.numbering import assign_ids
from coachyard.operators.ordering import (
    GroupOrder,
    nearest_non_null,
    running_max,
    running_min,
    running_sum,
)
from coachyard.operators.quantiles import exact_median
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """(key, place, value) rows skewed on the "hot" and null keys, with long runs of null values."""
    rng = Random(0)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            position**3,
            rng.randint(-50, 50) if position % 200 < 60 else None,
        )
        for position in range(-450, 450)
    ]


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("direction", ["earlier", "later"])
def test_running_aggregates(spark, request, skewed, sliced, direction):
    if sliced:
        request.getfixturevalue("small_slices")
    df = make_df(spark, "key place value", skewed)
    order = GroupOrder(df, ["key"], ["place"])
    assert order.cuts_groups == sliced
    value = F.col("value")
    result_df = getattr(order, direction)(
        df,
        a=running_sum(value),
        b=running_max(value),
        c=running_min(value),
        d=nearest_non_null(value),
    )

    expected, values_by_key = [], {}
    for key, position, current_value in (
        skewed if direction == "earlier" else reversed(skewed)
    ):
        window = values_by_key.setdefault(key, [])
        aggregates = (
            (max(window), min(window), window[-1]) if window else (None, None, None)
        )
        expected.append((position, sum(window), *aggregates))
        if current_value is not None:
            window.append(current_value)
    assert collect_sorted(result_df, "place", "a", "b", "c", "d") == sorted(expected)


def test_skewed_group_is_split_across_partitions(
    spark, configure, small_slices, skewed
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(spark, "key place value", skewed).repartition("key")
    numbered_df = GroupOrder(df, ["key"], ["place"]).numbered(df, "n")
    rows = collect_sorted(numbered_df.select("key", "n", F.spark_partition_id()))
    rows_per_partition = Counter(
        partition_id for key, _, partition_id in rows if key == "hot"
    )
    assert max(rows_per_partition.values()) < 0.6 * rows_per_partition.total()


def test_slice_boundaries_from_unrelated_data_do_not_change_results(
    spark, small_slices, skewed
):
    df = make_df(spark, "key place value", skewed)
    unrelated_df = df.selectExpr("'k7' AS key", "place div 5 AS place")
    assert collect_sorted(
        GroupOrder(unrelated_df, ["key"], ["place"]).numbered(df, "n")
    ) == collect_sorted(GroupOrder(df, ["key"], ["place"]).numbered(df, "n"))


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_ids_are_consecutive_under_any_partitioning(
    spark, configure, skewed, partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(partitions))
    df = make_df(spark, "key place value", skewed).repartition(partitions)
    numbered_df = assign_ids(df, "id", ["place"], 2**40)
    assert numbered_df.columns == ["key", "place", "value", "id"]
    assert collect_sorted(numbered_df, "id", "place") == list(
        enumerate((row[1] for row in skewed), 2**40)
    )


def test_as_of_joins_with_many_ties(spark, small_slices):
    rng = Random(1)
    lookups = [
        (n, rng.choice([1, 1, 2, 3]), rng.choice([5, rng.randrange(12)]))
        for n in range(400)
    ]
    events = [
        (rng.choice([1, 1, 2]), rng.randrange(2, 10), rng.randrange(99))
        for _ in range(60)
    ]
    df = make_df(spark, "id key at", lookups)
    events_df = make_df(spark, "key time tag", events)

    def compute_expected(aggregate, predicate) -> list[tuple]:
        return [
            (
                n,
                aggregate(
                    [
                        (time, tag)
                        for k, time, tag in events
                        if k == key and predicate(time, as_of)
                    ]
                ),
            )
            for n, key, as_of in lookups
        ]

    is_at_or_before = lambda time, as_of: time <= as_of
    is_after = lambda time, as_of: time > as_of
    latest_df = with_latest_event(df, "at", events_df, ["key"], ["time", "tag"]).select(
        "id", "event.tag"
    )
    assert collect_sorted(latest_df) == compute_expected(
        lambda matches: max(matches)[1] if matches else None, is_at_or_before
    )
    next_df = with_next_event(df, "at", events_df, ["key"], ["time", "tag"]).select(
        "id", "event.tag"
    )
    assert collect_sorted(next_df) == compute_expected(
        lambda matches: min(matches)[1] if matches else None, is_after
    )
    running_min_df = with_running_min(
        df, "at", events_df, ["key"], "time", "tag"
    ).select("id", "event")
    expected = compute_expected(
        lambda matches: min((tag for _, tag in matches), default=None), is_at_or_before
    )
    assert collect_sorted(running_min_df) == expected


def test_exact_median(spark, small_slices):
    rng = Random(2)
    groups = {"one": [4], "two": [1, 2], "ties": [1, 1, 9, 9], "three": [5, 5, 8]}
    groups["many"] = [rng.randrange(1000) for _ in range(500)]
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = exact_median(make_df(spark, "key value", rows), ["key"], "value")
    assert dict(collect_sorted(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }
