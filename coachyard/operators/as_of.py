"""As-of joins, implemented as a union and an ordered scan to avoid a range join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.operators.ordering import (
    GroupOrder,
    RunningAggregate,
    running_max,
    running_min,
)


def with_latest_event(
    rows: DataFrame,
    as_of_column: str,
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``event``: the latest event with matching keys at or before each row's ``as_of_column``.

    ``order`` lists the event time column, then tie-breakers, then any other columns to include.
    """
    return _as_of_join(
        rows,
        as_of_column,
        events,
        keys,
        order[0],
        F.struct(*order),
        running_max,
        ahead=False,
    )


def with_next_event(
    rows: DataFrame,
    as_of_column: str,
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``event``: the first event with matching keys strictly after ``as_of_column``."""
    return _as_of_join(
        rows,
        as_of_column,
        events,
        keys,
        order[0],
        F.struct(*order),
        running_min,
        ahead=True,
    )


def with_running_min(
    rows: DataFrame,
    as_of_column: str,
    events: DataFrame,
    keys: Sequence[str],
    event_time_column: str,
    value_column: str,
) -> DataFrame:
    """Add ``event``: the minimum value among events with matching keys up to each row's time."""
    return _as_of_join(
        rows,
        as_of_column,
        events,
        keys,
        event_time_column,
        F.col(value_column),
        running_min,
        ahead=False,
    )


def _as_of_join(
    rows: DataFrame,
    as_of_column: str,
    events: DataFrame,
    keys: Sequence[str],
    event_time_column: str,
    value: Column,
    aggregate: Callable[[Column], RunningAggregate],
    ahead: bool,
) -> DataFrame:
    # Events sort first on ties. The hash allows a skewed timestamp to be split into slices.
    def build_sort_keys(df: DataFrame, time_column: str, is_row: bool) -> list[Column]:
        salt = F.xxhash64(*df.columns)
        return [
            F.col(time_column).alias("_time"),
            F.lit(is_row).alias("_is_row"),
            salt.alias("_hash"),
        ]

    sort_columns = ["_time", "_is_row", "_hash"]
    timeline = rows.select("*", *build_sort_keys(rows, as_of_column, True)).unionByName(
        events.select(
            *keys,
            value.alias("_value"),
            *build_sort_keys(events, event_time_column, False)
        ),
        allowMissingColumns=True,
    )
    order = GroupOrder(timeline, keys, sort_columns)
    scan = order.later if ahead else order.earlier
    result = order.finish(scan(timeline, event=aggregate(F.col("_value"))))
    return result.filter("_is_row").drop("_value", *sort_columns)
