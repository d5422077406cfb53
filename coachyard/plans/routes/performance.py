"""Route profitability, booking lead time and ridership metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachyard.defaults import METRICS_START, PERIOD_END
from coachyard.functions.money import safe_divide, total
from coachyard.functions.statuses import (
    ENDED,
    is_low_load,
    line_has_id_card,
    load_factor,
    trip_has_status,
)
from coachyard.functions.times import (
    DatetimeLike,
    departs_between,
    departure_month,
    enclosing_periods,
    month_key,
)
from coachyard.operators.joins import read_with_merge_hint
from coachyard.operators.sales import (
    get_active_lines,
    filter_to_trips,
    join_bus_and_company,
    with_sales,
)
from coachyard.schema.tables import ROUTE
from coachyard.sources.releases import JobOutput
from coachyard.sources.station import Station

# A sketch has up to 2^13 registers, for a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13


def route_monthly_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute load factor and yield of ended trips per route and month, as ratios of sums."""
    station = Station.open(spark, source)
    return (
        with_sales(station["trips"].filter(trip_has_status(ENDED)), station)
        .groupBy(*ROUTE, *departure_month())
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passenger_count"),
            F.sum("available_seats").alias("empty_seats"),
            total("revenue").alias("revenue"),
            total("passenger_count * distance").alias("passenger_km"),
        )
        .withColumn("load_factor", load_factor("empty_seats"))
        .withColumn("revenue_per_km", safe_divide("revenue", "passenger_km"))
    )


def booking_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales and cumulative booked share per route by days before departure."""
    station = Station.open(spark, source)
    days_ahead = F.expr(
        "greatest(datediff(trip_date_time, booking_day), 0) AS days_ahead"
    )
    sales_by_lead_time = (
        get_active_lines(station)
        .join(read_with_merge_hint(station, "bookings"), "booking_id")
        .groupBy("trip_id", F.to_date("booking_date_time").alias("booking_day"))
        .agg(F.count("*").alias("line_count"), F.sum("price").alias("fares"))
        .join(station["trips"].filter(trip_has_status(ENDED)), "trip_id")
        .groupBy(*ROUTE, days_ahead)
        .agg(F.sum("line_count").alias("line_count"), F.sum("fares").alias("fares"))
    )
    # Each window partition has one row per day of lead time, regardless of ticket volume.
    route_window = Window.partitionBy(*ROUTE)
    cumulative_count = F.sum("line_count").over(
        route_window.orderBy(F.desc("days_ahead"))
    )
    return sales_by_lead_time.select(
        *ROUTE,
        "days_ahead",
        "line_count",
        safe_divide("fares", "line_count").alias("avg_fare"),
        safe_divide(cumulative_count, F.sum("line_count").over(route_window)).alias(
            "booked_share"
        ),
    )


def approx_route_travellers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct travellers per route by month, by year and overall.

    The monthly HyperLogLog sketches are saved as ``traveller_sketches``. They can be merged into
    any longer period without rescanning the booking lines; see ``travellers_by_period``.
    """
    station = Station.open(spark, source)
    trips = (
        station["trips"]
        .filter(trip_has_status(ENDED))
        .withColumn("month_key", month_key())
    )
    sketches = (
        get_active_lines(station)
        .filter(line_has_id_card())
        .join(trips, "trip_id")
        .groupBy(*ROUTE, "month_key")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(F.upper("passenger_ic"), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    job_output = JobOutput(station, output, "approx_route_travellers")
    return travellers_by_period(
        job_output.publish_table("traveller_sketches", sketches)
    )


def travellers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly route sketches into monthly, yearly and all-time estimates."""
    return (
        sketches.withColumn(
            "period_key", F.explode(enclosing_periods(F.col("month_key")))
        )
        .groupBy(*ROUTE, "period_key")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("travellers"),
        )
    )


def weakest_routes_per_company(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = METRICS_START,
    end: DatetimeLike = PERIOD_END,
    top: int = 3,
) -> DataFrame:
    """Return each company's ``top`` routes by low-load trips, as candidates for service cuts."""
    station = Station.open(spark, source)
    trips = station["trips"].filter(
        trip_has_status(ENDED) & departs_between(start, end)
    )
    metrics = {
        "trip_count": F.count("*"),
        "low_load_count": F.count_if(is_low_load()),
        "empty_seats": F.sum(F.when(is_low_load(), F.col("available_seats"))),
    }
    # Spark also applies the rank limit map-side, so each window partition stays small.
    rank_window = Window.partitionBy("company_id").orderBy(
        F.desc("low_load_count"), F.desc("empty_seats"), *ROUTE
    )
    return (
        join_bus_and_company(
            with_sales(trips, filter_to_trips(station, trips)), station
        )
        .groupBy("company_id", *ROUTE)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter("low_load_count > 0")
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top)
        .select("company_id", "route_rank", *ROUTE, *metrics)
    )
