"""Identify passengers to notify about cancelled or rescheduled trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions.statuses import CANCELLED, SCHEDULED, trip_has_status
from coachyard.functions.times import seconds_between
from coachyard.operators.as_of import with_latest_event, with_next_event
from coachyard.operators.joins import read_with_merge_hint
from coachyard.operators.sales import get_active_lines, materialize_for_trips
from coachyard.schema.tables import ROUTE
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station


def stranded_passengers(spark: SparkSession, source: str) -> DataFrame:
    """Find unrefunded passengers on cancelled trips, with the next bookable trip on their route."""
    station = Station.open(spark, source)
    columns = ["trip_id", *ROUTE, "trip_date_time"]
    cancelled_trips = (
        station["trips"].filter(trip_has_status(CANCELLED)).select(*columns)
    )
    bookable_trips = (
        station["trips"]
        .filter(trip_has_status(SCHEDULED))
        .filter("available_seats > 0")
    )
    suggestions = with_next_event(
        cancelled_trips,
        "trip_date_time",
        bookable_trips.select(*columns),
        ROUTE,
        ["trip_date_time", "trip_id"],
    )
    return get_active_lines(
        materialize_for_trips(station, suggestions.select("trip_id", "event"))
    ).selectExpr(
        "booking_id",
        "ticket_id",
        "trip_id",
        "price",
        "extension_id IS NOT NULL AS is_extended",
        "event.trip_id AS next_trip_id",
        "event.trip_date_time AS next_departure",
    )


def retimed_passengers(spark: SparkSession, source: str) -> DataFrame:
    """Find passengers whose departure time has changed since they booked."""
    station = Station.open(spark, source)
    trips = station["trips"].selectExpr(
        "trip_id", "trip_date_time AS current_departure"
    )
    departure_history = (
        station["trip_changes"]
        .filter(
            "trans_action IN ('INSERT', 'UPDATE') AND new_row.trip_date_time IS NOT NULL"
        )
        .selectExpr(
            "trip_id", "changed_at", "change_seq", "new_row.trip_date_time AS departure"
        )
    )
    # Few trips are ever rescheduled, so find them first and process only their booking lines.
    retimed_trips = materialize(
        departure_history.groupBy("trip_id")
        .agg(F.min("departure").alias("earliest"), F.max("departure").alias("latest"))
        .join(trips, "trip_id")
        .filter("earliest != current_departure OR latest != current_departure")
        .select(*trips.columns)
    )
    lines = materialize(
        get_active_lines(materialize_for_trips(station, retimed_trips))
        .join(read_with_merge_hint(station, "bookings"), "booking_id")
        .select(
            "booking_id",
            "ticket_id",
            "trip_id",
            "booking_date_time",
            "current_departure",
        )
    )
    lines_with_booked_departure = with_latest_event(
        lines,
        "booking_date_time",
        materialize(departure_history.distinct().join(retimed_trips, "trip_id")),
        keys=["trip_id"],
        order=["changed_at", "change_seq", "departure"],
    )
    shift_seconds = seconds_between(
        F.col("event.departure"), F.col("current_departure")
    )
    return lines_with_booked_departure.filter(shift_seconds != 0).select(
        "booking_id",
        "ticket_id",
        "trip_id",
        F.col("event.departure").alias("booked_departure"),
        "current_departure",
        (shift_seconds.cast("double") / 60).alias("moved_minutes"),
    )
