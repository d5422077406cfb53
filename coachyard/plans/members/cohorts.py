"""Cohort analysis of members by the month of their first booking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachyard.functions.money import safe_divide
from coachyard.sources.scratch import materialize
from coachyard.sources.station import load_table


def member_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count active and retained members per cohort and month.

    A member is active if they booked in that month, and retained if they booked then or later.
    """
    bookings = load_table(spark, source, "bookings")
    member_months = bookings.groupBy(
        "member_id", F.expr("trunc(date(booking_date_time), 'MM') AS month")
    )
    # Each member has at most one row per month here, so busy accounts cannot skew the window.
    member_months = member_months.count().selectExpr(
        "*",
        "min(month) OVER (PARTITION BY member_id) AS cohort_month",
        "month = max(month) OVER (PARTITION BY member_id) AS is_last",
    )
    agg_exprs = (
        "count(*) AS active",
        "sum(count) AS bookings",
        "count_if(is_last) AS leavers",
    )
    cohort_activity = materialize(
        member_months.groupBy("cohort_month", "month").agg(*map(F.expr, agg_exprs))
    )
    latest_month = F.lit(cohort_activity.agg(F.max("month")).first()[0]).cast("date")
    month_range = F.sequence("cohort_month", latest_month, F.expr("INTERVAL 1 MONTH"))
    date_spine = cohort_activity.filter("month = cohort_month").select(
        "cohort_month",
        F.expr("active AS cohort_size"),
        F.posexplode(month_range).alias("age", "month"),
    )
    retention_window = Window.partitionBy("cohort_month").orderBy(F.desc("month"))
    return date_spine.join(cohort_activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.col("age").alias("months_since"),
        "cohort_size",
        F.zeroifnull("active").alias("active_members"),
        F.zeroifnull("bookings").alias("booking_count"),
        F.zeroifnull(F.sum("leavers").over(retention_window)).alias("retained_members"),
        safe_divide("zeroifnull(active)", "cohort_size").alias("active_share"),
    )
