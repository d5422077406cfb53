"""Revenue per company and departure month.

A long-standing business rule limits the report to lines that were both extended and refunded. Pass
``all_lines=True`` to include ordinary sales.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import PERIOD_END, REPORTS_START
from coachyard.functions.money import cast_to_total, format_dollars, total
from coachyard.functions.times import (
    DatetimeLike,
    departs_between,
    departure_month,
    month_name,
)
from coachyard.operators import statements
from coachyard.operators.sales import (
    filter_to_trips,
    get_line_amounts,
    join_bus_and_company,
)
from coachyard.sources.releases import JobOutput
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

COMPANY_COLUMNS = ["company_id", "company_name"]
AMOUNT_COLUMNS = {
    "gross": "price",
    "extension_fees": "extension_fees",
    "refunds": "refund_amount",
}


def active_companies(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
) -> DataFrame:
    """Return the companies with a trip of any status in the period, sorted by name."""
    station = Station.open(spark, source)
    buses = (
        station["trips"].filter(departs_between(start, end)).select("bus_id").distinct()
    )
    companies = join_bus_and_company(buses, station).select(*COMPANY_COLUMNS).distinct()
    return companies.orderBy("company_name", "company_id")


def company_monthly_revenue(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
) -> DataFrame:
    """Sum monthly fares, fees and refunds per company, over lines both extended and refunded."""
    return _get_monthly_revenue(
        Station.open(spark, source), start, end, all_lines=False
    )


def company_monthly_revenue_all_lines(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
) -> DataFrame:
    """Sum monthly fares, fees and refunds per company, including ordinary sales."""
    return _get_monthly_revenue(Station.open(spark, source), start, end, all_lines=True)


def company_revenue_totals(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
    all_lines: bool = False,
) -> DataFrame:
    """Compute period net revenue per active company, with the grand total and company count."""
    companies = materialize(
        _aggregate_by_company(Station.open(spark, source), start, end, all_lines)
    )
    summary = _summarize_revenue(companies).select(F.struct("*")).scalar()
    return companies.withColumn("summary", summary).select(
        *companies.columns, "summary.*"
    )


def revenue_summary(
    spark: SparkSession,
    source: str,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
    all_lines: bool = False,
) -> DataFrame:
    """Return the revenue report's footer as a single row, with zeros for an empty period."""
    return _summarize_revenue(
        _aggregate_by_company(Station.open(spark, source), start, end, all_lines)
    )


def company_revenue_statements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: DatetimeLike = REPORTS_START,
    end: DatetimeLike = PERIOD_END,
    all_lines: bool = False,
    calendar_order: bool = False,
) -> DataFrame:
    """Render a monthly revenue statement for each active company, followed by the grand total."""
    station = Station.open(spark, source)
    report_columns = [
        statements.ReportColumn("Year-Month", 14, statements.month_label()),
        statements.ReportColumn("Gross Amount", 25, format_dollars("gross")),
        statements.ReportColumn("Extension Fees", 25, format_dollars("extension_fees")),
        statements.ReportColumn("Refund Amount", 25, format_dollars("refunds")),
        statements.ReportColumn("Net Revenue", 27, format_dollars("net_revenue")),
    ]
    details = statements.format_detail_lines(
        report_columns, calendar_order, "has_lines"
    ).alias("details")
    report_lines = statements.render_statements(
        _aggregate_by_company(station, start, end, all_lines, details),
        order_by=["company_name", "company_id"],
        cells=report_columns,
        subject="Company",
        name=F.col("company_name"),
        closing=F.format_string("Total net revenue: %s", format_dollars("net_revenue")),
        totals=[
            F.format_string("Total revenue: %s", format_dollars(total("net_revenue"))),
            F.format_string("Total number of companies: %d", F.count("*")),
        ],
    )
    parameters = dict(
        start=start, end=end, all_lines=all_lines, calendar_order=calendar_order
    )
    job_output = JobOutput(station, output, "company_revenue_statements", **parameters)
    statements.publish_report(job_output, report_lines)
    return report_lines


def _aggregate_company_months(
    station: Station, start: DatetimeLike, end: DatetimeLike, all_lines: bool
) -> DataFrame:
    """Aggregate revenue for each company and month with a trip in the period.

    Months without qualifying booking lines are kept, with ``has_lines`` set to false.
    """
    trips = station["trips"].filter(departs_between(start, end))
    lines = get_line_amounts(filter_to_trips(station, trips), all_lines)
    trip_totals = lines.groupBy("trip_id").agg(
        *(F.sum(column).alias(name) for name, column in AMOUNT_COLUMNS.items())
    )
    return (
        join_bus_and_company(trips.join(trip_totals, "trip_id", "left"), station)
        .groupBy(*COMPANY_COLUMNS, *departure_month())
        .agg(
            F.expr("count(gross) > 0 AS has_lines"),
            *(total(name).alias(name) for name in AMOUNT_COLUMNS),
        )
        .select(
            *COMPANY_COLUMNS,
            "has_lines",
            "year",
            "month",
            month_name("month").alias("month_name"),
            *AMOUNT_COLUMNS,
            cast_to_total("gross + extension_fees - refunds").alias("net_revenue"),
        )
    )


def _get_monthly_revenue(
    station: Station, start: DatetimeLike, end: DatetimeLike, all_lines: bool
) -> DataFrame:
    monthly_revenue = _aggregate_company_months(station, start, end, all_lines)
    return monthly_revenue.filter("has_lines").drop("company_name", "has_lines")


def _aggregate_by_company(
    station: Station,
    start: DatetimeLike,
    end: DatetimeLike,
    all_lines: bool,
    *extra_aggs: Column,
) -> DataFrame:
    monthly_revenue = _aggregate_company_months(station, start, end, all_lines)
    return monthly_revenue.groupBy(*COMPANY_COLUMNS).agg(
        total("net_revenue").alias("net_revenue"), *extra_aggs
    )


def _summarize_revenue(companies: DataFrame) -> DataFrame:
    return companies.agg(
        total("net_revenue").alias("total_revenue"), F.count("*").alias("company_count")
    )
