"""Reconciliation of revenue, payments and refunds against the underlying sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions.money import cast_to_total, total
from coachyard.functions.statuses import ENDED, trip_has_status
from coachyard.operators.joins import read_with_merge_hint
from coachyard.operators.sales import (
    LINE_NET_REVENUE_SQL,
    get_booking_fares,
    get_line_amounts,
)
from coachyard.sources.station import Station


def company_revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare each company's stored revenue with the earned and reported revenue of ended trips."""
    station = Station.open(spark, source)
    is_reported = "extension_fees IS NOT NULL AND refund_amount IS NOT NULL"
    bookings = read_with_merge_hint(station, "bookings").selectExpr(
        "booking_id", "true AS booked"
    )
    trip_totals = (
        get_line_amounts(station)
        .join(bookings, "booking_id", "left")
        .groupBy("trip_id")
        .agg(
            total(f"if(booked, {LINE_NET_REVENUE_SQL}, 0)").alias("earned"),
            total(f"if({is_reported}, {LINE_NET_REVENUE_SQL}, 0)").alias("reported"),
        )
    )
    company_totals = (
        station["trips"]
        .filter(trip_has_status(ENDED))
        .join(trip_totals, "trip_id", "left")
        .join(station["buses"], "bus_id")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("ended_trips"),
            F.sum("earned").alias("earned"),
            F.sum("reported").alias("reported"),
        )
    )
    companies = station["companies"].join(company_totals, "company_id", "left")
    return companies.select(
        "company_id",
        F.zeroifnull("ended_trips").alias("ended_trips"),
        cast_to_total("company_revenue").alias("stored_revenue"),
        cast_to_total("earned").alias("earned_revenue"),
        cast_to_total("reported").alias("reported_revenue"),
        cast_to_total("company_revenue - zeroifnull(earned)").alias("ledger_gap"),
        cast_to_total("earned - reported").alias("report_gap"),
    )


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find payments that are missing, unreferenced, or differ from the fares of their bookings."""
    station = Station.open(spark, source)
    expected_payments = (
        get_booking_fares(station)
        .groupBy("payment_id")
        .agg(F.count("*").alias("booking_count"), total("fares").alias("fare_total"))
    )
    problem_sql = """
        CASE WHEN payment_amount IS NULL THEN 'NO_PAYMENT'
             WHEN booking_count IS NULL THEN 'NO_BOOKING'
             WHEN payment_amount < fare_total THEN 'UNDERPAID'
             WHEN payment_amount > fare_total THEN 'OVERPAID' END"""
    return (
        expected_payments.join(station["payments"], "payment_id", "full")
        .select(
            "payment_id",
            F.expr(problem_sql).alias("problem"),
            F.zeroifnull("booking_count").alias("booking_count"),
            "payment_amount",
            cast_to_total("fare_total").alias("fare_total"),
            F.expr(
                "cast(payment_amount - zeroifnull(fare_total) AS decimal(20,2)) AS difference"
            ),
        )
        .filter("problem IS NOT NULL")
    )


def refund_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find refunds that are inconsistent with their booking lines.

    A refund is flagged if it is missing or unreferenced, exceeds the fare, has lines not marked
    as refunded, or uses a different method than the original payment.
    """
    station = Station.open(spark, source)
    expected_refunds = (
        station["booking_details"]
        .filter("refund_id IS NOT NULL")
        .join(read_with_merge_hint(station, "tickets"), "ticket_id", "left")
        .join(read_with_merge_hint(station, "bookings"), "booking_id", "left")
        .join(read_with_merge_hint(station, "payments"), "payment_id", "left")
        .groupBy("refund_id")
        .agg(
            F.count("*").alias("line_count"),
            total("price").alias("fare_total"),
            F.expr("every(upper(status) = 'REFUNDED') AS is_marked"),
            F.expr("min(upper(payment_method)) AS first_method"),
            F.expr("max(upper(payment_method)) AS last_method"),
        )
    )
    problem_sql = """
        CASE WHEN refund_amount IS NULL THEN 'NO_REFUND'
             WHEN line_count IS NULL THEN 'NO_LINE'
             WHEN refund_amount > fare_total THEN 'OVER_FARE'
             WHEN NOT is_marked THEN 'NOT_MARKED'
             WHEN first_method != last_method OR first_method != upper(refund_method)
                 THEN 'OTHER_METHOD' END"""
    return (
        expected_refunds.join(station["refunds"], "refund_id", "full")
        .select(
            "refund_id",
            F.expr(problem_sql).alias("problem"),
            F.zeroifnull("line_count").alias("line_count"),
            "refund_amount",
            cast_to_total("fare_total").alias("fare_total"),
        )
        .filter("problem IS NOT NULL")
    )
