"""Average fares per route, over all sold and unsold tickets on timetabled trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import PERIOD_END, REPORTS_START
from coachyard.functions.money import format_dollars, rounded_mean, safe_divide
from coachyard.functions.statuses import trip_is_on_timetable
from coachyard.functions.times import (
    DatetimeLike,
    departs_between,
    departure_month,
    month_name,
    format_datetime,
)
from coachyard.operators import statements
from coachyard.operators.sales import aggregate_trip_inventory
from coachyard.schema.tables import ROUTE
from coachyard.sources.releases import JobOutput
from coachyard.sources.station import Station


def active_routes(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
) -> DataFrame:
    """Return the routes with an ended or scheduled trip in the period, sorted by route."""
    return _get_distinct_routes(Station.open(spark, source), start, end).orderBy(*ROUTE)


def route_summary(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
) -> DataFrame:
    """Return the fare report's footer as a single row with the number of active routes."""
    return _get_distinct_routes(Station.open(spark, source), start, end).agg(
        F.count("*").alias("route_count")
    )


def route_monthly_fares(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
) -> DataFrame:
    """Compute the count and average price of tickets offered per route and month."""
    monthly_fares = _aggregate_monthly_fares(
        Station.open(spark, source), start, end
    ).filter("ticket_count > 0")
    return monthly_fares.select(
        *ROUTE, "year", "month", "month_name", "ticket_count", _average_fare()
    )


def route_period_fares(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
) -> DataFrame:
    """Compute the ticket-weighted average fare per active route; null if it has no tickets."""
    trips = _get_trip_offers(Station.open(spark, source), start, end)
    return (
        trips.groupBy(*ROUTE)
        .agg(*_fare_aggregates())
        .select(*ROUTE, "ticket_count", _average_fare())
    )


def route_fare_statements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
    calendar_order: bool = False,
) -> DataFrame:
    """Render each active route's monthly and period average fares, followed by the route count."""
    station = Station.open(spark, source)
    avg_fare = format_dollars(rounded_mean("fare_total", "ticket_count"))
    report_columns = [
        statements.ReportColumn("Year-Month", 100, statements.month_label()),
        statements.ReportColumn("Average fares", 19, avg_fare),
    ]
    details = statements.format_detail_lines(
        report_columns, calendar_order, where="ticket_count > 0"
    )
    routes = (
        _aggregate_monthly_fares(station, start, end)
        .groupBy(*ROUTE)
        .agg(*_fare_aggregates(), details.alias("details"))
    )
    report_lines = statements.render_statements(
        routes,
        order_by=ROUTE,
        cells=report_columns,
        subject="Route",
        name=F.concat_ws(" -> ", *ROUTE),
        closing=F.format_string(
            f"Average Fares over period ({format_datetime(start)}-{format_datetime(end)}): %s",
            avg_fare,
        ),
        totals=[F.format_string("Total number of routes: %d", F.count("*"))],
    )
    parameters = dict(start=start, end=end, calendar_order=calendar_order)
    statements.publish_report(
        JobOutput(station, output, "route_fare_statements", **parameters), report_lines
    )
    return report_lines


def _get_trips_in_period(
    station: Station, start: DatetimeLike, end: DatetimeLike
) -> DataFrame:
    return station["trips"].filter(trip_is_on_timetable() & departs_between(start, end))


def _get_distinct_routes(
    station: Station, start: DatetimeLike, end: DatetimeLike
) -> DataFrame:
    return _get_trips_in_period(station, start, end).select(*ROUTE).distinct()


def _get_trip_offers(
    station: Station, start: DatetimeLike, end: DatetimeLike
) -> DataFrame:
    inventory = aggregate_trip_inventory(station)
    return _get_trips_in_period(station, start, end).join(inventory, "trip_id", "left")


def _aggregate_monthly_fares(
    station: Station, start: DatetimeLike, end: DatetimeLike
) -> DataFrame:
    monthly_fares = (
        _get_trip_offers(station, start, end)
        .groupBy(*ROUTE, *departure_month())
        .agg(*_fare_aggregates())
    )
    return monthly_fares.withColumn("month_name", month_name("month"))


def _fare_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("ticket_count")).alias("ticket_count"),
        F.sum("fare_total").alias("fare_total"),
    ]


def _average_fare() -> Column:
    return safe_divide("fare_total", "ticket_count").alias("avg_fare")
