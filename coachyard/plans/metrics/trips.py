"""Occupancy and revenue metrics per trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import METRICS_START, PERIOD_END
from coachyard.functions.money import cast_to_total, safe_divide
from coachyard.functions.statuses import (
    ENDED,
    LOW_LOAD_THRESHOLD,
    is_low_load,
    load_factor,
    trip_has_status,
)
from coachyard.functions.times import DatetimeLike, departs_between
from coachyard.operators import sales
from coachyard.sources.station import Station

ROUTE_LABEL_SQL = "concat(start_terminal, ' -> ', end_terminal) AS route"


def active_passengers(spark: SparkSession, source: str) -> DataFrame:
    """Return the passenger manifest of all trips: booked or transferred lines without a refund."""
    return sales.get_active_lines(Station.open(spark, source)).select(
        "trip_id", "booking_id", "ticket_id", "passenger_ic", "price", "extension_id"
    )


def trip_passenger_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count active passengers per trip, including empty trips."""
    station = Station.open(spark, source)
    return sales.with_sales(station["trips"], station).select(
        "trip_id", "passenger_count"
    )


def trip_net_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute the net revenue credited when each trip ends: fares plus fees minus refunds.

    Net revenue is null for trips without sales.
    """
    station = Station.open(spark, source)
    trips = station["trips"].select("trip_id")
    return trips.join(sales.net_revenue_by_trip(station), "trip_id", "left")


def low_load_trips(
    spark: SparkSession, source: str, *, threshold: float = LOW_LOAD_THRESHOLD
) -> DataFrame:
    """Ended trips that carried passengers but ran under 40% full, the busiest first."""
    return (
        _get_low_load_trips(Station.open(spark, source), threshold)
        .withColumnRenamed("available_seats", "empty_seats")
        .select(
            "trip_date_time", "trip_id", "empty_seats", "passenger_count", "load_factor"
        )
        .orderBy(F.desc("passenger_count"), "empty_seats", "trip_id")
    )


def low_load_report(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = METRICS_START,
    end: DatetimeLike = PERIOD_END,
    threshold: float = LOW_LOAD_THRESHOLD,
) -> DataFrame:
    """Report a period's low-load trips with route, company and bus type, for timetable review."""
    station = _filter_to_ended_trips(Station.open(spark, source), start, end)
    return sales.join_bus_and_company(
        _get_low_load_trips(station, threshold), station
    ).selectExpr("trip_id", ROUTE_LABEL_SQL, "company_name", "bus_type", "load_factor")


def trip_yield(spark: SparkSession, source: str) -> DataFrame:
    """Compute fare revenue per passenger-kilometre for non-empty ended trips, highest first."""
    return (
        _compute_trip_yields(Station.open(spark, source))
        .select(
            "trip_date_time",
            "trip_id",
            "revenue",
            "passenger_count",
            "passenger_km",
            "revenue_per_km",
        )
        .orderBy(F.desc("revenue_per_km"), "trip_id")
    )


def yield_report(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = METRICS_START,
    end: DatetimeLike = PERIOD_END,
) -> DataFrame:
    """Report the yield of a period's ended trips with route and company, for pricing review."""
    station = _filter_to_ended_trips(Station.open(spark, source), start, end)
    return sales.join_bus_and_company(
        _compute_trip_yields(station), station
    ).selectExpr("trip_id", ROUTE_LABEL_SQL, "company_name", "revenue_per_km")


def _filter_to_ended_trips(
    station: Station, start: DatetimeLike, end: DatetimeLike
) -> Station:
    trips = station["trips"].filter(
        trip_has_status(ENDED) & departs_between(start, end)
    )
    return sales.filter_to_trips(station, trips).with_tables(trips=trips)


def _get_ended_trip_sales(station: Station) -> DataFrame:
    return (
        station["trips"]
        .filter(trip_has_status(ENDED))
        .join(sales.aggregate_trip_sales(station), "trip_id")
    )


def _get_low_load_trips(station: Station, threshold: float) -> DataFrame:
    trips = _get_ended_trip_sales(station).filter(is_low_load(threshold))
    return trips.withColumn("load_factor", load_factor())


def _compute_trip_yields(station: Station) -> DataFrame:
    return (
        _get_ended_trip_sales(station)
        .withColumn("passenger_km", cast_to_total("passenger_count * distance"))
        .withColumn("revenue_per_km", safe_divide("revenue", "passenger_km"))
    )
