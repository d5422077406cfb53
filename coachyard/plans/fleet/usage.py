"""Utilisation and maintenance cost metrics per bus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME
from coachyard.functions.money import cast_to_total, safe_divide
from coachyard.functions.statuses import ENDED, trip_has_status
from coachyard.functions.times import seconds_between
from coachyard.operators.as_of import with_next_event
from coachyard.operators.joins import allow_skew_split
from coachyard.operators.ordering import GroupOrder, nearest_non_null
from coachyard.schema.tables import SERVICE_DETAILS, SERVICES
from coachyard.sources.scratch import materialize
from coachyard.sources.staged import get_first_valid_rows, read_loaded_or_staged
from coachyard.sources.station import Station


def fleet_utilisation(spark: SparkSession, source: str) -> DataFrame:
    """Report ended trips, distance, active days, empty repositionings and longest gap per bus."""
    station = Station.open(spark, source)
    trips = station["trips"].filter(trip_has_status(ENDED))
    order = GroupOrder(trips, ["bus_id"], ["trip_date_time", "trip_id"])
    gap_seconds = seconds_between(
        F.col("previous.trip_date_time"), F.col("trip_date_time")
    )
    is_first_trip_of_day = (
        "date(trip_date_time) IS DISTINCT FROM date(previous.trip_date_time)"
    )
    usage = (
        order.earlier(
            trips, previous=nearest_non_null(F.struct("trip_date_time", "end_terminal"))
        )
        .groupBy("bus_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("distance").alias("total_distance"),
            F.expr(f"count_if({is_first_trip_of_day}) AS active_days"),
            F.expr(
                "count_if(start_terminal != previous.end_terminal) AS repositionings"
            ),
            (F.max(gap_seconds).cast("double") / 3600).alias("longest_gap_hours"),
        )
    )
    return (
        station["buses"]
        .select("bus_id", "company_id")
        .join(usage, "bus_id", "left")
        .fillna(0, ["trip_count", "active_days", "repositionings"])
        .withColumn("total_distance", cast_to_total("total_distance"))
    )


def distance_since_service(spark: SparkSession, source: str) -> DataFrame:
    """For each workshop visit, report the bus's trip count and distance since its previous visit."""
    station = Station.open(spark, source)
    visit_key = ["bus_id", "service_date"]
    visits = materialize(
        get_first_valid_rows(station["staged_rows"], SERVICE_DETAILS, RUN_TIME)
        .groupBy(*visit_key)
        .agg(F.count("*").alias("visit_count"))
    )
    trips = station["trips"].filter(trip_has_status(ENDED))
    trips = trips.select("trip_id", "bus_id", "trip_date_time", "distance")
    trip_totals = (
        with_next_event(trips, "trip_date_time", visits, ["bus_id"], ["service_date"])
        .groupBy("bus_id", F.col("event.service_date").alias("service_date"))
        .agg(
            F.count("*").alias("trip_count"), F.sum("distance").alias("total_distance")
        )
    )
    order = GroupOrder(visits, ["bus_id"], ["service_date"])
    return (
        order.earlier(
            visits, previous_service_date=nearest_non_null(F.col("service_date"))
        )
        .join(trip_totals, visit_key, "left")
        .select(
            *visits.columns,
            "previous_service_date",
            F.zeroifnull("trip_count").alias("trip_count"),
            cast_to_total("total_distance").alias("total_distance"),
        )
    )


def workshop_costs(spark: SparkSession, source: str) -> DataFrame:
    """Report each bus's workshop costs, in total and per kilometre of its ended trips.

    Visits for an unknown service are counted but add no cost.
    """
    station = Station.open(spark, source)
    services = allow_skew_split(
        read_loaded_or_staged(station, SERVICES, RUN_TIME), "service_id"
    )
    visits = (
        read_loaded_or_staged(station, SERVICE_DETAILS, RUN_TIME)
        .join(services, "service_id", "left")
        .groupBy("bus_id")
        .agg(F.count("*").alias("visits"), F.sum("cost").alias("cost"))
    )
    ended_trips = station["trips"].filter(trip_has_status(ENDED))
    distance_by_bus = ended_trips.groupBy("bus_id").agg(
        F.sum("distance").alias("distance")
    )
    buses = (
        station["buses"]
        .join(visits, "bus_id", "left")
        .join(distance_by_bus, "bus_id", "left")
    )
    return buses.select(
        "bus_id",
        "company_id",
        F.zeroifnull("visits").alias("visit_count"),
        cast_to_total("cost").alias("total_cost"),
        cast_to_total("distance").alias("total_distance"),
        safe_divide("zeroifnull(cost)", "distance").alias("cost_per_km"),
    )
