"""Streaming metrics for sales, payments and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions.money import cast_to_total, total
from coachyard.functions.statuses import (
    MINIMUM_PASSENGERS,
    SCHEDULED,
    is_low_load,
    line_is_active,
    load_factor,
    trip_has_status,
)
from coachyard.functions.times import seconds_between
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station
from coachyard.streaming.runner import TriggerConfig, run_stream
from coachyard.streaming.state import (
    get_latest_state,
    lookup_history,
    upsert_state,
    append_history,
    has_state_table,
)

DAILY_SALES_KEY = ["business_day", "pay_method"]


def stream_trip_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count passengers on scheduled trips as sales arrive, and flag trips with low occupancy."""
    station = Station.open(spark, source)
    scheduled_df = (
        station["trips"]
        .filter(trip_has_status(SCHEDULED))
        .select("trip_id", "available_seats")
    )
    tickets_df = materialize(
        station["tickets"].drop("seat_no").join(scheduled_df, "trip_id")
    )

    def write_batch(booking_lines_df: DataFrame, release: Release) -> None:
        passenger_counts_df = booking_lines_df.groupBy("ticket_id").agg(
            F.count("*").alias("passenger_count")
        )
        sales_df = tickets_df.join(passenger_counts_df, "ticket_id").selectExpr(
            *scheduled_df.columns,
            "passenger_count",
            "price * passenger_count AS revenue",
        )
        if has_state_table(release.station, "trip_load"):
            previous_totals_df = get_latest_state(
                release.station, "trip_load", ["trip_id"], among=sales_df
            )
            sales_df = sales_df.union(previous_totals_df.select(*sales_df.columns))
        trip_totals_df = sales_df.groupBy(*scheduled_df.columns).agg(
            F.sum("passenger_count").alias("passenger_count"),
            total("revenue").alias("revenue"),
        )
        load_metrics = {
            "load_factor": load_factor(),
            "below_minimum": F.col("passenger_count") < MINIMUM_PASSENGERS,
            "low_load": is_low_load(),
        }
        upsert_state(
            release, "trip_load", trip_totals_df.withColumns(load_metrics), ["trip_id"]
        )

    stream_df = (
        pace.read(station, "booking_details")
        .filter(line_is_active())
        .select("ticket_id")
    )
    published = run_stream(
        stream_df, JobOutput(station, output, "stream_trip_load"), write_batch, pace
    )
    return get_latest_state(published, "trip_load", ["trip_id"]).drop("available_seats")


def stream_daily_takings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate daily revenue by payment method, updating earlier days when late data arrives."""
    station = Station.open(spark, source)

    def read_transactions(transaction_type: str) -> DataFrame:
        return pace.read(station, f"{transaction_type}s").selectExpr(
            f"date({transaction_type}_date_time) AS business_day",
            f"upper({transaction_type}_method) AS pay_method",
            f"{transaction_type}_amount",
        )

    daily_revenue_df = (
        read_transactions("payment")
        .unionByName(read_transactions("refund"), allowMissingColumns=True)
        .groupBy(*DAILY_SALES_KEY)
        .agg(
            F.count("payment_amount").alias("payment_count"),
            total("payment_amount").alias("paid"),
            F.count("refund_amount").alias("refund_count"),
            total("refund_amount").alias("refunded"),
        )
        .withColumn("net_takings", cast_to_total("paid - refunded"))
    )

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        upsert_state(release, "daily_takings", batch_df, DAILY_SALES_KEY)

    job_output = JobOutput(station, output, "stream_daily_takings")
    published = run_stream(
        daily_revenue_df, job_output, write_batch, pace, mode="update"
    )
    return get_latest_state(published, "daily_takings", DAILY_SALES_KEY)


def stream_paid_bookings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within_hours: int = 24,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Confirm bookings paid within ``within_hours`` of the booking time, in either arrival order.

    A stream-stream join would keep every booking in state indefinitely and send all bookings for a
    payment to one task. Instead, bookings are buffered in a table only until their payment arrives,
    and the batch join can split a skewed payment key.
    """
    station = Station.open(spark, source)
    streams = [
        pace.read(station, "bookings"),
        pace.read(station, "payments").drop("payment_method"),
    ]

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        batch_df = materialize(batch_df, session=spark)
        bookings_df = batch_df.filter("booking_id IS NOT NULL").select(
            *streams[0].columns
        )
        payments_df = new_payments_df = batch_df.filter("booking_id IS NULL").select(
            *streams[1].columns
        )
        if has_state_table(release.station, "seen_payments"):
            # Only the new bookings can match an earlier payment.
            previous_payments_df = lookup_history(
                release.station.written("seen_payments"), bookings_df, "payment_id"
            )
            payments_df = payments_df.unionByName(previous_payments_df)
            bookings_df = bookings_df.unionByName(release.station["waiting_bookings"])

        delay_seconds = seconds_between(
            F.col("booking_date_time"), F.col("payment_date_time")
        )
        joined_df = materialize(bookings_df.join(payments_df, "payment_id", "left"))
        confirmed_df = joined_df.filter(
            F.abs(delay_seconds) <= within_hours * 3600
        ).select(
            "booking_id",
            "member_id",
            "payment_id",
            "payment_amount",
            delay_seconds.cast("double").alias("delay_seconds"),
        )
        unmatched_df = joined_df.filter("payment_date_time IS NULL").select(
            *bookings_df.columns
        )
        release.concurrently(
            lambda: append_history(
                release, "seen_payments", new_payments_df, "payment_id"
            ),
            lambda: release.append("paid_bookings", confirmed_df),
            lambda: release.replace("waiting_bookings", unmatched_df),
        )

    stream_df = streams[0].unionByName(streams[1], allowMissingColumns=True)
    job_output = JobOutput(
        station, output, "stream_paid_bookings", within_hours=within_hours
    )
    return run_stream(stream_df, job_output, write_batch, pace).written("paid_bookings")
