"""Member account analytics: spending, high-volume accounts and linked accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions.money import total
from coachyard.functions.statuses import line_has_id_card
from coachyard.operators.graphs import connected_components
from coachyard.operators.joins import read_with_merge_hint, allow_skew_split
from coachyard.operators.sales import LINE_NET_REVENUE_SQL, get_line_amounts
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station, load_table


def member_spending(spark: SparkSession, source: str) -> DataFrame:
    """Compute each member's booking count and total spending, which no other job maintains."""
    station = Station.open(spark, source)
    booking_totals = (
        get_line_amounts(station)
        .groupBy("booking_id")
        .agg(F.count("*").alias("lines"), F.expr(f"sum({LINE_NET_REVENUE_SQL}) AS net"))
    )
    return (
        station["bookings"]
        .join(booking_totals, "booking_id", "left")
        .groupBy("member_id")
        .agg(
            F.count("*").alias("booking_count"),
            F.max("booking_date_time").alias("last_booking_at"),
            F.zeroifnull(F.sum("lines")).alias("line_count"),
            total("net").alias("total_spending"),
        )
    )


def approx_heavy_members(
    spark: SparkSession, source: str, *, one_in: int = 200
) -> DataFrame:
    """Find accounts, such as ticket counters and agencies, with at least 1/``one_in`` of bookings.

    Partial aggregation collapses these hot keys before the shuffle, so no sketch is needed and
    ``booking_estimate`` is an exact count.
    """
    bookings = load_table(spark, source, "bookings")
    return (
        bookings.groupBy("member_id")
        .agg(F.count("*").alias("booking_estimate"))
        .withColumn("total_bookings", bookings.agg(F.count("*")).scalar())
        .filter(F.col("booking_estimate") * one_in >= F.col("total_bookings"))
    )


def linked_members(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that book for the same passengers, such as households and duplicate accounts.

    Members who share a passenger ID card are linked to the lowest member ID for that card rather
    than pairwise, so each card produces only one edge per member.
    """
    station = Station.open(spark, source)
    card_members = materialize(
        station["booking_details"]
        .filter(line_has_id_card())
        .join(read_with_merge_hint(station, "bookings"), "booking_id")
        .selectExpr("upper(passenger_ic) AS card", "member_id")
        .distinct()
    )
    shared_cards = (
        card_members.groupBy("card")
        .agg(F.min("member_id").alias("a"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = card_members.join(
        allow_skew_split(shared_cards, "card"), "card"
    ).selectExpr("a", "member_id AS b")
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "member_id")
    )
    groups = components.groupBy("component").agg(
        F.min("member_id").alias("group_id"), F.count("*").alias("group_size")
    )
    members = station["bookings"].select("member_id").distinct()
    member_groups = components.join(allow_skew_split(groups, "component"), "component")
    return members.join(member_groups, "member_id", "left").selectExpr(
        "member_id",
        "coalesce(group_id, member_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
