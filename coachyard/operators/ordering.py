"""Skew-tolerant running aggregates and row numbers.

A plain window sends all rows for a key to one task. ``GroupOrder`` takes a bounded sample and
splits each group that is too large for one task into slices of consecutive rows. Each slice is
windowed independently, then combined with the partial aggregates of the preceding slices. If no
group is that large, the plan is an ordinary window.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coachyard.sources.scratch import materialize

# Session config for the minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.coachyard.minSliceRows"
MIN_SLICE_ROWS = 25_000

# MAX_SLICES caps the sample, the boundary list and the broadcast aggregates at any data size.
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed slice by slice."""

    value: Column
    running: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    by_position: bool = False


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum that is 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the nearest non-null value."""
    return RunningAggregate(
        value, lambda column: F.last(column, True), F.coalesce, by_position=True
    )


class GroupOrder:
    """A skew-tolerant window, partitioned by ``keys`` and ordered by ``order_by``.

    ``reference_df`` is eagerly counted and sampled to choose slice boundaries. Boundaries affect
    only how work is distributed, never the result, so any cheap DataFrame with a distribution
    similar to the real data will do. Rows that tie on ``order_by`` must be interchangeable.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._by = list(order_by)
        self._group = f"struct({', '.join(keys)})"
        self._point = (
            f"struct({self._group} AS grp, struct({', '.join(order_by)}) AS place)"
        )
        self._slice = f"_slice_{uuid.uuid4().hex[:8]}"
        self._cuts = _choose_slice_boundaries(
            reference_df.selectExpr(f"{self._point} AS point")
        )

    @property
    def cuts_groups(self) -> bool:
        """Whether any group is split. If so, each call scans its input twice, so keep it cheap."""
        return self._cuts is not None

    def earlier(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each aggregate over the strictly preceding rows of the same group."""
        return self._accumulate(df, aggregates, forward=True)

    def later(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each aggregate over the strictly following rows of the same group."""
        return self._accumulate(df, aggregates, forward=False)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        counted = self.earlier(df, **{output_col: running_sum(F.lit(1))})
        return self.finish(counted.withColumn(output_col, F.col(output_col) + 1))

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop the helper column that lets successive calls share one shuffle."""
        return df.drop(self._slice)

    def _accumulate(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], forward: bool
    ) -> DataFrame:
        order_by = [F.asc(name) if forward else F.desc(name) for name in self._by]

        def build_window_columns(*partition_by: str) -> dict[str, Column]:
            window = _preceding_window(partition_by, order_by)
            return {
                name: agg.running(agg.value).over(window)
                for name, agg in aggregates.items()
            }

        if self._cuts is None:
            window_cols = build_window_columns(*self._keys)
            no_carry = F.lit(None)
            return df.withColumns(
                {
                    n: agg.merge(window_cols[n], no_carry)
                    for n, agg in aggregates.items()
                }
            )

        sliced = partitioned = df
        if self._slice not in df.columns:
            sliced = self._cuts.with_slice(df, self._point, self._slice)
            # Repartition explicitly, or Spark would reuse a partitioning on the keys alone.
            partitioned = sliced.repartition(*self._keys, self._slice)
        windowed = partitioned.withColumns(
            build_window_columns(*self._keys, self._slice)
        )
        slice_key = F.expr(f"struct({self._group} AS grp, {self._slice} AS slice)")
        carry_df = self._carried(sliced, slice_key, aggregates, forward)
        return (
            windowed.join(F.broadcast(carry_df), slice_key == F.col("_piece"), "left")
            .withColumns(
                {
                    n: agg.merge(F.col(n), F.col(f"_far.{n}"))
                    for n, agg in aggregates.items()
                }
            )
            .drop("_piece", "_far")
        )

    def _carried(
        self,
        sliced: DataFrame,
        slice_key: Column,
        aggregates: dict[str, RunningAggregate],
        forward: bool,
    ) -> DataFrame:
        """Compute the carry-in for each slice of a split group: at most two rows per boundary."""
        direction, last_by = (F.asc, F.max_by) if forward else (F.desc, F.min_by)

        def aggregate_slice(agg: RunningAggregate) -> Column:
            if agg.by_position:
                return last_by(
                    agg.value, F.when(agg.value.isNotNull(), F.struct(*self._by))
                )
            return agg.running(agg.value)

        leading_key = F.col(self._keys[0])
        sliced = sliced.filter(
            leading_key.isin(self._cuts.leading_keys) | leading_key.isNull()
        )
        if len(self._keys) > 1:
            split_groups = F.array_distinct(self._cuts.points["grp"])
            sliced = sliced.filter(F.array_contains(split_groups, F.expr(self._group)))
        partials = sliced.groupBy(slice_key.alias("_piece")).agg(
            *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
        )
        window = _preceding_window(["_piece.grp"], [direction("_piece.slice")])
        carry = F.struct(
            *(
                agg.running(F.col(n)).over(window).alias(n)
                for n, agg in aggregates.items()
            )
        )
        return materialize(partials.select("_piece", carry.alias("_far")))


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class _SliceBoundaries(NamedTuple):
    """The sorted points at which a new slice begins, as a literal array."""

    points: Column
    count: int
    leading_keys: list

    def with_slice(self, df: DataFrame, point_sql: str, output_col: str) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before its point.

        The binary search is unrolled because Spark generates code for projections but not lambdas.
        """
        slice_index = F.col(output_col)
        df = df.withColumn(output_col, F.lit(0))
        for power in reversed(range(self.count.bit_length())):
            boundary_reached = F.get(
                self.points, slice_index + (2**power - 1)
            ) <= F.expr(point_sql)
            df = df.withColumn(
                output_col,
                slice_index + F.when(boundary_reached, 2**power).otherwise(0),
            )
        return df


def _choose_slice_boundaries(points: DataFrame) -> _SliceBoundaries | None:
    """Pick boundaries at even steps in a sorted sample, wherever one group spans the whole step."""
    conf = points.sparkSession.conf
    point_type = points.schema["point"].dataType
    row_count = points.count()
    num_slices = min(
        row_count // int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )
    if num_slices < 2:
        return None
    step = SAMPLES_PER_SLICE
    is_boundary = f"i % {step} = 0 AND p.grp = get(sample, i - {step}).grp"
    boundaries_json, count, leading_keys = (
        points.sample(min(1.0, num_slices * step / row_count), seed=0)
        .agg(F.sort_array(F.collect_list("point")).alias("sample"))
        .selectExpr(f"filter(sample, (p, i) -> {is_boundary}) AS cuts")
        .selectExpr(
            "to_json(cuts)",
            "size(cuts)",
            f"array_distinct(cuts.grp.{point_type['grp'].dataType.names[0]})",
        )
        .first()
    )
    # Round-trip through JSON to get one typed literal. This may truncate timestamps, so sort again.
    boundaries = F.from_json(
        F.lit(boundaries_json), f"array<{point_type.simpleString()}>"
    )
    return (
        _SliceBoundaries(F.sort_array(boundaries), count, leading_keys)
        if count
        else None
    )
