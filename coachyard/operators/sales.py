"""Passenger, fare and revenue metrics shared by most jobs.

Tickets can be heavily skewed towards one trip. Booking lines are therefore aggregated per trip,
with partial aggregation before the shuffle, and only then joined one-to-one to trips.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.money import cast_to_total, total
from coachyard.functions.statuses import line_is_active
from coachyard.operators.joins import (
    read_with_merge_hint,
    sparse_join,
    prepare_sparse_join,
    allow_skew_split,
)
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

LINE_NET_REVENUE_SQL = "price + zeroifnull(extension_fees) - zeroifnull(refund_amount)"
TICKETS_PER_TASK = 500_000


def filter_to_trips(station: Station, trips: DataFrame) -> Station:
    """Filter tickets to the given trips before they are joined to booking lines.

    The result has no size estimate, so Spark chooses later join strategies from runtime statistics.
    """
    trip_ids = allow_skew_split(trips.select("trip_id"), "trip_id")
    return station.with_tables(tickets=station["tickets"].join(trip_ids, "trip_id"))


def materialize_for_trips(station: Station, trips: DataFrame) -> Station:
    """Filter tickets to a small set of distinct trips and add those trips' columns.

    The tickets are materialized so that their size is known at planning time. If there are few,
    Spark broadcasts them and avoids shuffling the booking lines. If there are many, the lines are
    also prefiltered to candidate matches.
    """
    tickets = (
        station["tickets"]
        .drop("seat_no")
        .join(allow_skew_split(trips, "trip_id"), "trip_id")
    )
    lines, tickets = prepare_sparse_join(
        station["booking_details"], materialize(tickets), ["ticket_id"]
    )
    return station.with_tables(tickets=tickets, booking_details=lines)


def get_sold_lines(station: Station) -> DataFrame:
    """Return booking lines of any status, with their ticket's price and trip."""
    return station["booking_details"].join(
        read_with_merge_hint(station, "tickets"), "ticket_id"
    )


def get_active_lines(station: Station) -> DataFrame:
    """Return the sold lines that are still active."""
    return get_sold_lines(station).filter(line_is_active())


def aggregate_trip_sales(station: Station) -> DataFrame:
    """Compute ``passenger_count`` and fare ``revenue`` for each trip with an active line."""
    tickets = _count_passengers_by_ticket(station).join(
        read_with_merge_hint(station, "tickets"), "ticket_id"
    )
    return tickets.groupBy("trip_id").agg(
        F.sum("passengers").alias("passenger_count"),
        total("price * passengers").alias("revenue"),
    )


def get_passenger_lines(station: Station) -> DataFrame:
    """Return active lines, without passenger details, from a ``materialize_for_trips`` station."""
    return get_active_lines(station).select(
        *station["tickets"].columns, "booking_id", "extension_id"
    )


def count_passengers_by_trip(lines: DataFrame) -> DataFrame:
    """Compute ``passenger_count`` per trip from the output of ``get_passenger_lines``."""
    # Skew is detected by size in bytes, and ticket IDs alone would compress to almost nothing.
    return lines.groupBy("trip_id").agg(F.count("booking_id").alias("passenger_count"))


def with_sales(trips: DataFrame, station: Station) -> DataFrame:
    """Add ``passenger_count`` and ``revenue`` to trips, using 0 for trips without passengers."""
    return trips.join(aggregate_trip_sales(station), "trip_id", "left").withColumns(
        {
            "passenger_count": F.zeroifnull("passenger_count"),
            "revenue": cast_to_total("revenue"),
        }
    )


def get_ticket_occupancy(station: Station) -> DataFrame:
    """Return all tickets with their active line count as ``passengers``, or null if unoccupied.

    Spark sizes partitions by compressed bytes, so one task would sort millions of these narrow rows
    and hold their downstream aggregates too. Large tables are therefore partitioned by row count.
    """
    tickets = read_with_merge_hint(station, "tickets")
    num_partitions = estimate_ticket_partitions(station)
    if num_partitions:
        tickets = tickets.repartition(num_partitions, "ticket_id")
    return tickets.join(
        _count_passengers_by_ticket(station, num_partitions), "ticket_id", "left"
    )


def estimate_ticket_partitions(station: Station) -> int | None:
    """Return the partition count for a row per ticket, or None if default parallelism is enough."""
    num_partitions = math.ceil(station["tickets"].count() / TICKETS_PER_TASK)
    return (
        num_partitions
        if num_partitions > station.spark.sparkContext.defaultParallelism
        else None
    )


def sum_by_keys(
    df: DataFrame, keys: list[str], num_partitions: int | None
) -> DataFrame:
    """Sum all non-key columns by high-cardinality keys, using ``num_partitions`` if given.

    A plain groupBy holds all keys of a file split or coalesced partition in one hash table.
    Repartitioning gives each task an even share. Rows are first aggregated by source partition, so
    a hot key's rows don't all land in one task.
    """
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    if num_partitions:
        salted = df.withColumn("_origin", F.spark_partition_id())
        salted = (
            salted.repartition(num_partitions, *keys, "_origin")
            .groupBy(*keys, "_origin")
            .agg(*sums)
        )
        df = salted.drop("_origin").repartition(num_partitions, *keys)
    return df.groupBy(*keys).agg(*sums)


def _count_passengers_by_ticket(
    station: Station, num_partitions: int | None = None
) -> DataFrame:
    lines = station["booking_details"].filter(line_is_active())
    return sum_by_keys(
        lines.selectExpr("ticket_id", "1 AS passengers"), ["ticket_id"], num_partitions
    )


def aggregate_trip_inventory(station: Station) -> DataFrame:
    """Compute ``ticket_count`` and ``fare_total`` per trip, including unsold tickets."""
    tickets = station["tickets"].groupBy("trip_id")
    return tickets.agg(
        F.count("*").alias("ticket_count"), F.sum("price").alias("fare_total")
    )


def count_tickets_by_trip_price(station: Station) -> DataFrame:
    """Compute ``ticket_count`` per trip and ``price``."""
    return (
        station["tickets"]
        .groupBy("trip_id", "price")
        .agg(F.count("*").alias("ticket_count"))
    )


def get_booking_fares(station: Station) -> DataFrame:
    """Return all bookings with total ``fares`` over lines of any status, or null without lines."""
    fares = (
        get_sold_lines(station).groupBy("booking_id").agg(F.sum("price").alias("fares"))
    )
    return station["bookings"].join(fares, "booking_id", "left")


def get_line_amounts(station: Station, all_lines: bool = True) -> DataFrame:
    """Return sold lines with their ``extension_fees`` and ``refund_amount``, null where absent.

    With ``all_lines=False``, return only lines that have both an extension and a refund.
    """
    lines = station["booking_details"]
    fees = station["ticket_extensions"].select("extension_id", "extension_fees")
    refunds = station["refunds"].select("refund_id", "refund_amount")
    if not all_lines:
        line_amounts = lines.join(fees, "extension_id").join(refunds, "refund_id")
    else:
        # Most lines have no extension or refund and can skip both joins.
        is_unadjusted = F.expr("extension_id IS NULL AND refund_id IS NULL")
        adjusted = _left_join_salting_nulls(
            lines.filter(~is_unadjusted), fees, "extension_id"
        )
        adjusted = _left_join_salting_nulls(adjusted, refunds, "refund_id")
        line_amounts = adjusted.unionByName(
            lines.filter(is_unadjusted), allowMissingColumns=True
        )
    return line_amounts.join(read_with_merge_hint(station, "tickets"), "ticket_id")


def _left_join_salting_nulls(
    lines: DataFrame, amounts: DataFrame, key: str
) -> DataFrame:
    """Left-join on a nullable key, salting nulls with ``ticket_id`` to avoid a skewed partition."""
    join_condition = F.expr(f"coalesce({key}, ticket_id) = _key AND {key} IS NOT NULL")
    return lines.join(
        amounts.withColumnRenamed(key, "_key"), join_condition, "left"
    ).drop("_key")


def net_revenue_by_trip(station: Station) -> DataFrame:
    """Sum fares plus fees minus refunds per trip, over lines of any status whose booking exists."""
    lines = get_line_amounts(station).join(
        read_with_merge_hint(station, "bookings"), "booking_id"
    )
    return lines.groupBy("trip_id").agg(
        total(LINE_NET_REVENUE_SQL).alias("net_revenue")
    )


def get_refundable_lines(station: Station, lines: DataFrame) -> DataFrame:
    """Return the paid, unextended lines with the fare to refund on cancellation.

    ``lines`` is the materialized output of ``get_passenger_lines``. Each step is materialized
    before it is joined to the next large table, so a typical batch scans those tables without
    shuffling them. A larger batch shuffles only the bookings and payments that may match.
    """
    line_cols = [
        name for name in lines.columns if name not in ("price", "extension_id")
    ]
    booked_lines = sparse_join(
        station["bookings"], lines.filter("extension_id IS NULL"), ["booking_id"]
    )
    paid_lines = materialize(booked_lines.select(*line_cols, "price", "payment_id"))
    return sparse_join(station["payments"], paid_lines, ["payment_id"]).selectExpr(
        *line_cols,
        "cast(price AS decimal(10,2)) AS refund_amount",
        "payment_method AS refund_method",
    )


def join_bus_and_company(trips: DataFrame, station: Station) -> DataFrame:
    """Add bus and company columns, dropping trips where either is missing."""
    buses = station["buses"].join(station["companies"], "company_id")
    return trips.join(
        buses.select("bus_id", "bus_type", "company_id", "company_name"), "bus_id"
    )
