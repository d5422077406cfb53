"""Batch job that closes departed trips still marked as scheduled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME, RUN_USER
from coachyard.functions.money import cast_to_total
from coachyard.functions.statuses import MINIMUM_PASSENGERS, SCHEDULED, trip_has_status
from coachyard.functions.times import DatetimeLike, moment
from coachyard.operators import sales
from coachyard.operators.effects import write_effects
from coachyard.operators.rules import CANCEL, STATUS, RuleSet
from coachyard.operators.verdicts import (
    validate_single_requests,
    get_initial_trip_states,
)
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station


def close_departed_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_time: DatetimeLike = RUN_TIME,
    user: str = RUN_USER,
) -> DataFrame:
    """End the departed scheduled trips that had enough passengers; cancel and refund the rest.

    A status or cancellation request is generated for each trip, so the same rules and effects apply
    as in the request jobs.
    """
    station = Station.open(spark, source)

    def write(release: Release) -> None:
        departed_trips = _get_departed_trips(station, run_time)
        filtered_station = sales.materialize_for_trips(
            station, departed_trips.select("trip_id")
        )
        passenger_lines = materialize(sales.get_passenger_lines(filtered_station))
        trips_to_close = materialize(
            _with_passenger_count(departed_trips, passenger_lines)
        )
        cancelled_lines = passenger_lines.join(
            trips_to_close.filter("NOT ends"), "trip_id", "left_semi"
        )
        revenue, refundable = release.concurrently(
            lambda: materialize(sales.net_revenue_by_trip(filtered_station)),
            lambda: materialize(sales.get_refundable_lines(station, cancelled_lines)),
        )
        kinds = [CANCEL, STATUS]
        initial_states = get_initial_trip_states(
            station, trips_to_close.select("trip_id", "passenger_count"), refundable
        )
        verdicts = validate_single_requests(
            _build_closing_requests(trips_to_close, user),
            initial_states,
            RuleSet(kinds),
        )
        verdicts = materialize(verdicts)
        release.concurrently(
            lambda: release.replace(
                "closed_trips",
                _build_closing_summary(trips_to_close, verdicts, revenue),
            ),
            lambda: write_effects(
                release, verdicts, refundable, kinds, run_time, revenue
            ),
        )

    job_output = JobOutput(
        station, output, "close_departed_trips", run_time=run_time, user=user
    )
    return job_output.publish(write).written("closed_trips")


def _get_departed_trips(station: Station, run_time: DatetimeLike) -> DataFrame:
    return (
        station["trips"]
        .filter(
            trip_has_status(SCHEDULED) & (F.col("trip_date_time") < moment(run_time))
        )
        .join(station["buses"], "bus_id", "left_semi")
    )


def _with_passenger_count(trips: DataFrame, passenger_lines: DataFrame) -> DataFrame:
    trips_with_counts = trips.join(
        sales.count_passengers_by_trip(passenger_lines), "trip_id", "left"
    )
    return trips_with_counts.fillna(0, ["passenger_count"]).selectExpr(
        "trip_id",
        "distance",
        "passenger_count",
        f"passenger_count >= {MINIMUM_PASSENGERS} AS ends",
    )


def _build_closing_requests(trips_to_close: DataFrame, user: str) -> DataFrame:
    return trips_to_close.selectExpr(
        "trip_id AS request_id",
        f"if(ends, '{STATUS}', '{CANCEL}') AS request_kind",
        "trip_id",
        "cast(NULL AS decimal(7,2)) AS price",
        "int(NULL) AS quantity",
        "if(ends, 'End', NULL) AS new_status",
    ).withColumn("user_id", F.lit(user))


def _build_closing_summary(
    trips_to_close: DataFrame, verdicts: DataFrame, revenue: DataFrame
) -> DataFrame:
    closed_trips = trips_to_close.join(verdicts, "trip_id").join(
        revenue, "trip_id", "left"
    )
    return closed_trips.select(
        "trip_id",
        "passenger_count",
        F.col("status_after").alias("new_status"),
        cast_to_total("if(ends, distance, 0)").alias("added_distance"),
        cast_to_total("if(ends, net_revenue, 0)").alias("added_revenue"),
        "refund_count",
        "refund_total",
    )
