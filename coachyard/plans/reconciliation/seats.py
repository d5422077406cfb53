"""Reconciliation of seat availability and seat numbers against ticket sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.operators.sales import (
    get_active_lines,
    sum_by_keys,
    estimate_ticket_partitions,
    get_ticket_occupancy,
)
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

# Placeholder seat number for open-date tickets, which have no assigned seat.
OPEN_SEAT = "OPEN"
SEAT_KEY = ["trip_id", "seat_no"]


def seat_inventory_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find trips whose available seats and free tickets differ, or with more tickets than seats."""
    station = Station.open(spark, source)
    inventory = (
        get_ticket_occupancy(station)
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(F.isnull("passengers")).alias("free_tickets"),
        )
    )
    return (
        station["trips"]
        .join(inventory, "trip_id", "left")
        .fillna(0, ["ticket_count", "free_tickets"])
        .join(station["buses"], "bus_id", "left")
        .selectExpr(
            "trip_id",
            "available_seats",
            "ticket_count",
            "free_tickets",
            "available_seats - free_tickets AS seat_drift",
            "if(ticket_count < bus_capacity, 0, ticket_count - bus_capacity) AS excess_tickets",
        )
        .filter("seat_drift != 0 OR excess_tickets > 0")
    )


def double_sold_seats(spark: SparkSession, source: str) -> DataFrame:
    """Find double-booked seats, caused by a ticket sold twice or a duplicate seat number.

    Simple sums identify the few affected seats, so only their bookings need a distinct count.
    """
    station = Station.open(spark, source)
    occupied_seats = (
        get_ticket_occupancy(station)
        .filter(f"passengers > 0 AND seat_no != '{OPEN_SEAT}'")
        .selectExpr(*SEAT_KEY, "passengers AS line_count", "1 AS ticket_count")
    )
    oversold_seats = materialize(
        sum_by_keys(
            occupied_seats, SEAT_KEY, estimate_ticket_partitions(station)
        ).filter("line_count > 1")
    )
    tickets = materialize(station["tickets"].join(oversold_seats, SEAT_KEY))
    return (
        get_active_lines(station.with_tables(tickets=tickets))
        .groupBy(*oversold_seats.columns)
        .agg(
            F.count_distinct("booking_id").alias("booking_count"),
            F.min("booking_id").alias("first_booking_id"),
        )
    )
