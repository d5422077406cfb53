"""Unearned revenue: fares sold but not yet travelled or refunded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import EXPORT_TIME
from coachyard.functions.money import cast_to_total, total
from coachyard.functions.times import DatetimeLike, to_datetime
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

MOVEMENTS = ("sold", "travelled", "refunded")


def unearned_fares(
    spark: SparkSession, source: str, *, end: DatetimeLike = EXPORT_TIME
) -> DataFrame:
    """Roll each company's unearned fare balance forward monthly, through the month of ``end``.

    A fare is released by its refund or its ended trip, whichever is earlier; ties count as refunds.
    A release dated before the sale is recorded in the month of the sale.
    """
    station = Station.open(spark, source)
    end_month = F.lit(to_datetime(end).date().replace(day=1))
    lines = station["booking_details"].join(station["bookings"], "booking_id")
    # Most lines have a null refund_id. Exclude them from the join to avoid skewing one partition.
    refunded_lines = lines.filter("refund_id IS NOT NULL").join(
        station["refunds"], "refund_id", "left"
    )
    lines = refunded_lines.unionByName(
        lines.filter("refund_id IS NULL"), allowMissingColumns=True
    )
    trips = station["trips"].join(station["buses"], "bus_id")
    ended_at_sql = "if(upper(trip_status) = 'END', trip_date_time, NULL) AS ended_at"
    trips = materialize(trips.selectExpr("trip_id", "company_id", ended_at_sql))
    lines = lines.join(station["tickets"], "ticket_id").join(trips, "trip_id")
    events = lines.withColumn(
        "released_at", F.least("refund_date_time", "ended_at")
    ).selectExpr(
        "company_id",
        "price",
        """stack(2, 'sold', booking_date_time,
            CASE released_at WHEN refund_date_time THEN 'refunded' WHEN ended_at THEN 'travelled'
            END, greatest(released_at, booking_date_time)) AS (kind, moment)""",
    )
    agg_exprs = (
        total(f"if(kind = '{kind}', price, 0)").alias(kind) for kind in MOVEMENTS
    )
    monthly_totals = events.groupBy(
        "company_id", F.expr("trunc(date(moment), 'MM') AS day")
    ).agg(*agg_exprs)
    monthly_totals = materialize(monthly_totals.filter(F.col("day") <= end_month))
    month_range = F.sequence(F.min("day"), end_month, F.expr("INTERVAL 1 MONTH")).alias(
        "span"
    )
    date_spine = (
        monthly_totals.groupBy("company_id")
        .agg(month_range)
        .withColumn("day", F.explode("span"))
    )
    net_change_sql = "zeroifnull(sold - travelled - refunded)"
    closing_balance_sql = (
        f"sum({net_change_sql}) OVER (PARTITION BY company_id ORDER BY day)"
    )
    return date_spine.join(monthly_totals, ["company_id", "day"], "left").select(
        "company_id",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        cast_to_total(f"{closing_balance_sql} - {net_change_sql}").alias("opening"),
        *(cast_to_total(kind).alias(kind) for kind in MOVEMENTS),
        cast_to_total(closing_balance_sql).alias("closing"),
    )
