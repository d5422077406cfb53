"""Ticket price trends and distributions per route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachyard.defaults import PERIOD_END, REPORTS_START
from coachyard.functions.money import safe_divide
from coachyard.functions.statuses import trip_is_on_timetable
from coachyard.functions.times import DatetimeLike, departs_between, departure_month
from coachyard.operators.joins import allow_skew_split
from coachyard.operators.quantiles import price_percentiles
from coachyard.operators.sales import (
    aggregate_trip_inventory,
    count_tickets_by_trip_price,
)
from coachyard.schema.tables import ROUTE
from coachyard.sources.station import Station


def route_fare_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of each route's monthly average fare."""
    station = Station.open(spark, source)
    monthly_fares = (
        station["trips"]
        .filter(trip_is_on_timetable())
        .join(aggregate_trip_inventory(station), "trip_id")
        .groupBy(*ROUTE, *departure_month())
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            safe_divide("sum(fare_total)", "sum(ticket_count)").alias("avg_fare"),
        )
    )
    window = Window.partitionBy(*ROUTE).orderBy(F.expr("year * 12 + month"))
    return monthly_fares.withColumns(
        {
            name: safe_divide(
                "avg_fare", F.max("avg_fare").over(window.rangeBetween(-lag, -lag))
            )
            for name, lag in (("month_ratio", 1), ("year_ratio", 12))
        }
    )


def approx_fare_quantiles(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END
) -> DataFrame:
    """Compute ticket price quantiles per route for a period.

    The quantiles are exact: prices have low cardinality, so counting them is cheaper than a sketch.
    """
    station = Station.open(spark, source)
    trips = station["trips"].filter(
        trip_is_on_timetable() & departs_between(start, end)
    )
    percentiles = {
        "min_fare": 0,
        "p10_fare": 10,
        "p50_fare": 50,
        "p90_fare": 90,
        "max_fare": 100,
    }
    return price_percentiles(
        count_tickets_by_trip_price(station).join(trips, "trip_id"), ROUTE, percentiles
    )


def fare_outliers(spark: SparkSession, source: str, *, factor: int = 5) -> DataFrame:
    """Find tickets priced above ``factor`` times or below ``1 / factor`` of the route median."""
    station = Station.open(spark, source)
    trips = station["trips"].select("trip_id", *ROUTE)
    price_counts = count_tickets_by_trip_price(station).join(trips, "trip_id")
    medians = price_percentiles(price_counts, ROUTE, {"median_fare": 50}).filter(
        "median_fare > 0"
    )
    price = F.col("price")
    median = F.col("median_fare")
    direction = F.when(price > median * factor, "HIGH").when(
        price * factor < median, "LOW"
    )
    return (
        station["tickets"]
        .join(trips.join(allow_skew_split(medians, *ROUTE), ROUTE), "trip_id")
        .select("ticket_id", "trip_id", price, median, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )
