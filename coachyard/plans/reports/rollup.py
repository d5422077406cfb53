"""Sales rollup with subtotals by company and period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions.money import total
from coachyard.functions.times import enclosing_periods, month_key
from coachyard.operators.sales import LINE_NET_REVENUE_SQL, get_line_amounts
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

ROLLUP_KEY = ["company_key", "period_key"]


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up lines, trips, bookings and revenue per company and overall, by month, year and all time.

    Every measure except the booking count is additive and is rolled up from company-month totals.
    A booking may span several company-months, so bookings are pre-aggregated by the set they span.
    This avoids shuffling every line once for each of the six grouping sets.
    """
    station = Station.open(spark, source)
    trips = station["trips"].join(station["buses"], "bus_id")
    trips = trips.select("trip_id", "company_id", month_key().alias("month_key"))
    lines = materialize(
        get_line_amounts(station)
        .join(trips, "trip_id")
        .selectExpr(
            *trips.columns, "booking_id", "price", f"{LINE_NET_REVENUE_SQL} AS net"
        )
    )
    monthly_sales = lines.groupBy("company_id", "month_key").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("trip_id").alias("trip_count"),
        F.sum("price").alias("gross"),
        F.sum("net").alias("net_revenue"),
    )
    bookings_by_span = (
        lines.groupBy("booking_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("company_id", "month_key"))).alias(
                "span"
            )
        )
        .groupBy("span")
        .agg(F.count("*").alias("booking_count"))
    )
    rollup_keys = F.array_distinct(F.flatten(F.transform("span", _build_rollup_keys)))
    booking_counts = bookings_by_span.select("booking_count", F.inline(rollup_keys))
    partial_aggregates = (
        monthly_sales.select(
            "*", F.inline(_build_rollup_keys(F.struct("company_id", "month_key")))
        )
        .unionByName(booking_counts, allowMissingColumns=True)
        .unionByName(
            spark.sql("SELECT 'all', 'all'").toDF(*ROLLUP_KEY), allowMissingColumns=True
        )
    )
    count_columns = ("line_count", "trip_count", "booking_count")
    return partial_aggregates.groupBy(*ROLLUP_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        total("gross").alias("gross"),
        total("net_revenue").alias("net_revenue"),
    )


def _build_rollup_keys(company_month: Column) -> Column:
    """Return an array of the six rollup keys that a company-month contributes to."""

    def build_company_keys(company: Column) -> Column:
        periods = enclosing_periods(company_month["month_key"])
        company = company.alias("company_key")
        return F.transform(
            periods, lambda period: F.struct(company, period.alias("period_key"))
        )

    return F.concat(
        build_company_keys(company_month["company_id"].cast("string")),
        build_company_keys(F.lit("all")),
    )
