"""Assign trips to buses by capacity.

One company may own most of the fleet, so trips are never joined to every bus of their company. Both
jobs use the company's capacity classes instead, of which there is only one per distinct bus size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachyard.functions.statuses import ENDED, SCHEDULED, is_low_load, trip_has_status
from coachyard.operators.as_of import with_running_min
from coachyard.operators.joins import allow_skew_split
from coachyard.operators.ordering import GroupOrder
from coachyard.operators.sales import aggregate_trip_sales, with_sales
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

COMPANY_DAY_KEY = ["company_id", "trip_day"]
BUS_CLASS_KEY = ["company_id", "capacity"]


def bus_downsizing(spark: SparkSession, source: str) -> DataFrame:
    """For each low-load trip, find the company's smallest bus that could have seated its passengers."""
    station = Station.open(spark, source)
    buses = _select_buses(station)
    capacity_classes = (
        buses.groupBy(*BUS_CLASS_KEY)
        .agg(F.min("joined_date").alias("since"))
        .groupBy("company_id")
        .agg(F.collect_list(F.struct("capacity", "since")).alias("classes"))
    )
    is_eligible = "c.capacity >= passenger_count AND c.capacity < bus_capacity AND c.since <= departure"
    trips = materialize(
        station["trips"]
        .filter(trip_has_status(ENDED))
        .withColumnRenamed("trip_date_time", "departure")
        .join(aggregate_trip_sales(station), "trip_id")
        .filter(is_low_load())
        .join(station["buses"], "bus_id")
        .join(allow_skew_split(capacity_classes, "company_id"), "company_id")
        .selectExpr(
            "trip_id",
            "departure",
            "passenger_count",
            "bus_capacity",
            "company_id",
            f"array_min(filter(classes, c -> {is_eligible}).capacity) AS capacity",
        )
    )
    return with_running_min(
        trips, "departure", buses, BUS_CLASS_KEY, "joined_date", "bus_id"
    ).selectExpr(
        "trip_id",
        "passenger_count",
        "bus_capacity",
        "event AS smaller_bus_id",
        "capacity AS smaller_capacity",
    )


def reassign_buses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reassign buses per company and day to cover the most scheduled trips with the fewest seats.

    Writes one optimal assignment to ``bus_plan``. Unassigned trips have a null ``bus_id``.
    """
    station = Station.open(spark, source)

    def write(release: Release) -> None:
        release.replace("bus_plan", _compute_optimal_assignment(station))

    plan = (
        JobOutput(station, output, "reassign_buses").publish(write).written("bus_plan")
    )
    return plan.groupBy(*COMPANY_DAY_KEY).agg(
        F.count("*").alias("trip_count"),
        F.sum("current_capacity").alias("current_capacity"),
        F.count("bus_id").alias("covered_trips"),
        F.zeroifnull(F.sum("capacity")).alias("planned_capacity"),
    )


def _select_buses(station: Station) -> DataFrame:
    return station["buses"].selectExpr(
        "company_id", "bus_capacity AS capacity", "bus_id", "joined_date"
    )


def _compute_optimal_assignment(station: Station) -> DataFrame:
    """Queue each day's trips by passenger count and assign buses in ascending order of capacity.

    Each bus gets the next unassigned trip if it has enough seats. A bus can serve every trip that a
    smaller one can, so this greedy assignment covers the most trips with the least total capacity.
    """
    trips = materialize(
        with_sales(station["trips"].filter(trip_has_status(SCHEDULED)), station)
        .join(station["buses"], "bus_id")
        .selectExpr(
            "trip_id",
            "company_id",
            "date(trip_date_time) AS trip_day",
            "passenger_count",
            "bus_id AS current_bus_id",
            "bus_capacity AS current_capacity",
        )
    )
    buses = _select_buses(station)
    trip_queue = GroupOrder(
        trips, COMPANY_DAY_KEY, ["passenger_count", "trip_id"]
    ).numbered(trips, "place")
    numbered_buses = GroupOrder(buses, BUS_CLASS_KEY, ["bus_id"]).numbered(
        buses, "bus_no"
    )
    return (
        trip_queue.join(
            allow_skew_split(_compute_queue_ranges(trips, buses), *COMPANY_DAY_KEY),
            COMPANY_DAY_KEY,
            "left",
        )
        .selectExpr(
            "*", "get(filter(shares, s -> place BETWEEN s.head AND s.tail), 0) AS share"
        )
        .selectExpr(
            "*", "share.capacity AS capacity", "place - share.head + 1 AS bus_no"
        )
        .join(numbered_buses, [*BUS_CLASS_KEY, "bus_no"], "left")
        .select(*trips.columns, "bus_id", "capacity")
    )


def _compute_queue_ranges(trips: DataFrame, buses: DataFrame) -> DataFrame:
    """Compute the queue positions ``head`` to ``tail`` that each capacity class serves, per company and day.

    Classes up to c serve served(c) = min(served(c - 1) + buses(c), fitting(c)) trips. In closed form,
    this is the cumulative bus count minus the running maximum surplus of buses over trips that fit.
    """
    demand = trips.groupBy(*COMPANY_DAY_KEY, "passenger_count").agg(
        F.count("*").alias("trips")
    )
    capacity_classes = buses.groupBy(*BUS_CLASS_KEY).agg(F.count("*").alias("buses"))
    capacity_window = Window.partitionBy(*COMPANY_DAY_KEY).orderBy("capacity")
    surplus = F.greatest(F.col("fleet") - F.col("fitting"), F.lit(0))
    return (
        allow_skew_split(demand.join(capacity_classes, "company_id"), "company_id")
        .groupBy(*COMPANY_DAY_KEY, "capacity", "buses")
        .agg(F.expr("sum(if(passenger_count <= capacity, trips, 0)) AS fitting"))
        .withColumn("fleet", F.sum("buses").over(capacity_window))
        .withColumn("tail", F.col("fleet") - F.max(surplus).over(capacity_window))
        .withColumn("head", F.lag("tail", 1, 0).over(capacity_window) + 1)
        .groupBy(*COMPANY_DAY_KEY)
        .agg(F.collect_list(F.struct("capacity", "head", "tail")).alias("shares"))
    )
